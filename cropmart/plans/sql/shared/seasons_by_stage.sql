-- uses: weather_by_stage
SELECT stage, municipality_id, season_year, sum(rain_mm) AS rain_mm, sum(et0_mm) AS et0_mm
FROM weather_by_stage
WHERE municipality_id IS NOT NULL
GROUP BY ALL
