-- uses: months_by_stage, dim_crop
SELECT crop_code, price_year, price_month, price, bag_kg
FROM months_by_stage SEMI JOIN dim_crop USING (crop_code)
WHERE stage <= 2
QUALIFY stage = max(stage) OVER (PARTITION BY crop_code, price_year, price_month)
