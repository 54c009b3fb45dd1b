-- uses: harvests_by_stage, seasons_by_stage, months_by_stage
SELECT fact_table, key_text, any_value(figure) AS stale_value
FROM (
    SELECT stage, 'fact_production' AS fact_table, concat_ws('|', municipality_id, crop_year, crop_code) AS key_text,
           quantity_t::DOUBLE AS figure
    FROM harvests_by_stage
    UNION ALL
    SELECT stage, 'fact_season_weather', concat_ws('|', municipality_id, season_year), rain_mm FROM seasons_by_stage
    UNION ALL
    SELECT stage, 'fact_monthly_price', concat_ws('|', crop_code, price_year, price_month), price FROM months_by_stage
)
WHERE stage <= 2
GROUP BY ALL
HAVING max(stage) = 1
