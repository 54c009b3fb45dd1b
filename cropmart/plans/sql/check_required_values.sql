SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows, filled = total_rows AS passed
FROM (
    SELECT 'raw_production' AS table_name, count(*) AS total_rows,
           unnest(['municipality_id', 'municipality_name', 'crop_year', 'crop_code', 'crop_name']) AS column_name,
           unnest([
               count(municipality_id), count(municipality_name), count(crop_year), count(crop_code), count(crop_name)
           ]) AS filled
    FROM raw_production
    UNION ALL
    SELECT 'raw_weather', count(*), unnest(['municipality_id', 'obs_date']),
           unnest([count(municipality_id), count(obs_date)])
    FROM raw_weather
    UNION ALL
    SELECT 'raw_prices', count(*), unnest(['crop_code', 'price_date']), unnest([count(crop_code), count(price_date)])
    FROM raw_prices
)
