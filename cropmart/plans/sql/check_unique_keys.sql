-- uses: municipality_names
SELECT *
FROM (
    SELECT 'municipality_name' AS check_name, municipality_id::VARCHAR AS key_text,
           count(DISTINCT municipality) AS occurrences
    FROM municipality_names GROUP BY ALL
    UNION ALL SELECT 'crop_name', crop_code::VARCHAR, count(DISTINCT crop_name) FROM raw_production GROUP BY ALL
    UNION ALL
    SELECT 'production_measure', municipality_id || '|' || crop_year || '|' || crop_code || '|' || measure_code,
           count(*)
    FROM raw_production GROUP BY ALL
    UNION ALL SELECT 'weather_day', municipality_id || '|' || obs_date, count(*) FROM raw_weather GROUP BY ALL
    UNION ALL SELECT 'price_point', series_id || '|' || price_date, count(*) FROM raw_prices GROUP BY ALL
)
WHERE occurrences >= 2 AND key_text IS NOT NULL
