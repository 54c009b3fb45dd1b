-- uses: trusted_pairs
SELECT municipality_id, crop_year,
       rain_mm / nullif(avg(rain_mm) OVER the_rest, 0) AS rain_ratio,
       yield_kg_ha / nullif(avg(yield_kg_ha) OVER the_rest, 0) AS yield_ratio,
       row_number() OVER (PARTITION BY municipality_id ORDER BY rain_mm, crop_year)::INT AS dryness_rank
FROM trusted_pairs
WINDOW the_rest AS (
    PARTITION BY municipality_id ORDER BY crop_year
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(*) OVER (PARTITION BY municipality_id) > 1
