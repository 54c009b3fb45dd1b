-- uses: production_responses, weather_responses, price_responses
SELECT feed, slice_key, reloaded, coalesce(held, 0) AS rows_before, if(reloaded, rows_before, 0) AS rows_deleted,
       if(reloaded, fetched, 0)::BIGINT AS rows_written
FROM (
    SELECT 'production' AS feed, crop_year::VARCHAR AS slice_key,
           count(DISTINCT territory_id) = count(*) FILTER (chosen) AS reloaded, sum(size) FILTER (chosen) AS fetched
    FROM production_responses GROUP BY ALL
    UNION ALL
    SELECT 'weather', municipality_id::VARCHAR, bool_or(chosen), sum(size) FILTER (chosen)
    FROM weather_responses GROUP BY ALL
    UNION ALL
    SELECT 'prices', series_id, bool_or(chosen), sum(size) FILTER (chosen) FROM price_responses GROUP BY ALL
) LEFT JOIN (
    SELECT 'production' AS feed, crop_year::VARCHAR AS slice_key, count(*) AS held FROM raw_production GROUP BY ALL
    UNION ALL SELECT 'weather', municipality_id::VARCHAR, count(*) FROM raw_weather GROUP BY ALL
    UNION ALL SELECT 'prices', series_id, count(*) FROM raw_prices GROUP BY ALL
) USING (feed, slice_key)
