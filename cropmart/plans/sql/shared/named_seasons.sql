-- uses: fact_season_weather, dim_municipality
SELECT municipality_id, municipality, season_year, rain_mm, et0_mm
FROM fact_season_weather JOIN dim_municipality USING (municipality_id)
