-- uses: trusted_pairs
SELECT municipality_id, count(*) AS seasons,
       if(count(DISTINCT rain_mm) > 1 AND count(DISTINCT yield_kg_ha) > 1, corr(yield_kg_ha, rain_mm), NULL)
           AS correlation,
       if(count(DISTINCT rain_mm) > 1, regr_slope(yield_kg_ha, rain_mm), NULL) AS kg_per_mm
FROM trusted_pairs
GROUP BY ALL
HAVING count(*) >= 3
