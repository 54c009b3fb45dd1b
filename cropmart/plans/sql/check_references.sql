-- uses: fact_production, fact_season_weather, fact_monthly_price, dim_municipality, dim_crop
SELECT 'fact_production' AS fact_table, 'dim_municipality' AS dimension_table, municipality_id AS missing_key,
       count(*) AS fact_rows
FROM fact_production ANTI JOIN dim_municipality USING (municipality_id) GROUP BY ALL
UNION ALL
SELECT 'fact_production', 'dim_crop', crop_code, count(*)
FROM fact_production ANTI JOIN dim_crop USING (crop_code) GROUP BY ALL
UNION ALL
SELECT 'fact_season_weather', 'dim_municipality', municipality_id, count(*)
FROM fact_season_weather ANTI JOIN dim_municipality USING (municipality_id) GROUP BY ALL
UNION ALL
SELECT 'fact_monthly_price', 'dim_crop', crop_code, count(*)
FROM fact_monthly_price ANTI JOIN dim_crop USING (crop_code) GROUP BY ALL
