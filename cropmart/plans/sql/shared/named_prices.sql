-- uses: fact_monthly_price, dim_crop
SELECT crop_code, crop, price_year, price_month, price, bag_kg
FROM fact_monthly_price JOIN dim_crop USING (crop_code)
