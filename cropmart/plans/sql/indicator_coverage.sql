-- uses: named_production, fact_season_weather, fact_revenue
SELECT crop_code, crop_year, count(*) AS facts, count(named_production.yield_kg_ha) AS with_yield,
       count(rain_mm) AS with_rain, count(revenue_ha) AS with_revenue,
       coalesce(sum(area_ha) FILTER (rain_mm IS NOT NULL), 0) / nullif(sum(area_ha), 0) AS rain_area_share
FROM named_production
LEFT JOIN fact_revenue USING (municipality_id, crop_year, crop_code)
LEFT JOIN (SELECT *, season_year AS crop_year FROM fact_season_weather) USING (municipality_id, crop_year)
GROUP BY ALL
