-- uses: named_production
SELECT crop_code, crop_year,
       row_number() OVER (PARTITION BY crop_code, crop_year ORDER BY quantity_t DESC, municipality_id)::INT AS rank_no,
       municipality_id, municipality, quantity_t::DOUBLE AS quantity_t,
       quantity_t / nullif(sum(quantity_t) OVER (PARTITION BY crop_code, crop_year), 0) AS total_share
FROM named_production
WHERE quantity_t IS NOT NULL
QUALIFY rank_no <= 10
