-- uses: fact_production, dim_municipality, dim_crop
SELECT crop_year, municipality_id, municipality, state_code, crop_code, crop, area_ha, quantity_t, yield_kg_ha
FROM fact_production JOIN dim_municipality USING (municipality_id) JOIN dim_crop USING (crop_code)
