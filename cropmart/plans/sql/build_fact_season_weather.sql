-- uses: fact_season_weather
SELECT * REPLACE (rain_mm::DOUBLE AS rain_mm, et0_mm::DOUBLE AS et0_mm) FROM fact_season_weather
