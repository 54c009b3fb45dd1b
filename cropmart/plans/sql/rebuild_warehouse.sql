-- uses: municipalities_by_stage, crops_by_stage, harvests_by_stage, seasons_by_stage, months_by_stage, harvest_months
WITH municipalities AS (SELECT municipality_id FROM municipalities_by_stage WHERE stage = 3),
crops AS (SELECT crop_code FROM crops_by_stage WHERE stage = 3),
harvests AS (
    FROM harvests_by_stage JOIN municipalities USING (municipality_id) JOIN crops USING (crop_code) WHERE stage = 3
),
seasons AS (FROM seasons_by_stage JOIN municipalities USING (municipality_id) WHERE stage = 4),
months AS (FROM months_by_stage JOIN crops USING (crop_code) WHERE stage = 4)
SELECT 'raw_production' AS object_name, count(*) AS row_count, max(crop_year) AS latest_year
FROM reloaded_production WHERE reloaded
UNION ALL SELECT 'raw_weather', count(*), year(max(obs_date))::INT FROM fetched_weather
UNION ALL SELECT 'raw_prices', count(*), year(max(price_date))::INT FROM fetched_prices
UNION ALL SELECT 'dim_municipality', count(*), NULL FROM municipalities
UNION ALL SELECT 'dim_crop', count(*), NULL FROM crops
UNION ALL SELECT 'data_dictionary', count(*), NULL FROM dictionary_entries
UNION ALL SELECT unnest(['fact_production', 'production_view']), count(*), max(crop_year) FROM harvests
UNION ALL SELECT unnest(['fact_season_weather', 'season_weather_view']), count(*), max(season_year) FROM seasons
UNION ALL SELECT unnest(['fact_monthly_price', 'monthly_price_view']), count(*), max(price_year) FROM months
UNION ALL SELECT 'price_seasonality_view', count(DISTINCT (crop_code, price_month)), NULL FROM months
UNION ALL
SELECT 'rain_yield_view', count(*), max(crop_year)
FROM harvests JOIN seasons USING (municipality_id) WHERE crop_year = season_year AND crop_code = 40124
UNION ALL
SELECT 'revenue_view', count(*), max(crop_year)
FROM months JOIN harvest_months USING (crop_code, price_month) JOIN harvests USING (crop_code)
WHERE crop_year = price_year AND yield_kg_ha IS NOT NULL
