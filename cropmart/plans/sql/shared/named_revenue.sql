-- uses: fact_revenue, dim_municipality, dim_crop
SELECT municipality_id, municipality, crop_year, crop, crop_code, yield_kg_ha, harvest_price, bag_kg, revenue_ha
FROM fact_revenue JOIN dim_municipality USING (municipality_id) JOIN dim_crop USING (crop_code)
