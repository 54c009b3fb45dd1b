-- uses: fact_production, fact_season_weather, season_counts
-- The quadratic term is the slope on what is left of x * x once its own regression on x is removed.
WITH samples AS (
    SELECT crop_code, rain_mm / 1000 AS x, yield_kg_ha::DOUBLE AS y
    FROM fact_season_weather
    JOIN season_counts USING (municipality_id, season_year)
    JOIN fact_production USING (municipality_id)
    WHERE is_complete AND crop_year = season_year AND yield_kg_ha IS NOT NULL
    QUALIFY count(DISTINCT rain_mm) OVER (PARTITION BY crop_code) >= 5
),
bent AS (SELECT *, x * x - x * regr_slope(x * x, x) OVER (PARTITION BY crop_code) AS bend FROM samples),
curved AS (SELECT *, regr_slope(y, bend) OVER (PARTITION BY crop_code) AS quadratic FROM bent),
sloped AS (SELECT *, regr_slope(y - quadratic * x * x, x) OVER (PARTITION BY crop_code) AS linear FROM curved)
SELECT crop_code, count(*) AS samples, avg(y - linear * x - quadratic * x * x) AS intercept,
       any_value(linear) AS linear, any_value(quadratic) AS quadratic,
       stddev_pop(y - linear * x - quadratic * x * x) AS rmse
FROM sloped
GROUP BY crop_code
