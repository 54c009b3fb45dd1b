-- uses: fetched_production, fetched_weather, fetched_prices
-- Stage 1 is a raw table as given, and stage 2 that table after the run.
WITH years AS (
    SELECT crop_year, count(DISTINCT territory_id) FILTER (http_status = 200 AND body <> '') AS fetched,
           count(*) FILTER (chosen) = (SELECT greatest(count(DISTINCT territory_id), 1) FROM production_payloads)
               AS reloaded
    FROM range(2013, 2024) planned(crop_year)
    LEFT JOIN (production_responses JOIN production_payloads USING (payload_id, territory_id, crop_year))
        USING (crop_year)
    GROUP BY crop_year
), sites AS (
    SELECT municipality_id, sign(count(*) FILTER (http_status = 200 AND body <> '')) AS fetched,
           bool_or(chosen) IS TRUE AS reloaded
    FROM weather_sites
    LEFT JOIN (weather_responses JOIN weather_payloads USING (payload_id, municipality_id)) USING (municipality_id)
    GROUP BY ALL
), series AS (
    SELECT series_id, crop_code, sign(count(*) FILTER (http_status = 200 AND body <> '')) AS fetched,
           bool_or(chosen) IS TRUE AS reloaded
    FROM price_series LEFT JOIN (price_responses JOIN price_payloads USING (payload_id, series_id)) USING (series_id)
    GROUP BY ALL
), production AS (
    SELECT 1 AS stage, * FROM raw_production
    UNION ALL BY NAME SELECT 2 AS stage, * FROM raw_production ANTI JOIN (FROM years WHERE reloaded) USING (crop_year)
    UNION ALL BY NAME SELECT 2 AS stage, * FROM fetched_production
    WHERE payload_id IN (SELECT payload_id FROM production_responses JOIN years USING (crop_year) WHERE reloaded)
), weather AS (
    SELECT 1 AS stage, * FROM raw_weather
    UNION ALL BY NAME SELECT 2 AS stage, * FROM raw_weather
    ANTI JOIN (FROM sites WHERE reloaded) USING (municipality_id)
    UNION ALL BY NAME SELECT 2 AS stage, * FROM fetched_weather SEMI JOIN sites USING (municipality_id)
), prices AS (
    SELECT 1 AS stage, * FROM raw_prices
    UNION ALL BY NAME SELECT 2 AS stage, * FROM raw_prices ANTI JOIN (FROM series WHERE reloaded) USING (series_id)
    UNION ALL BY NAME SELECT 2 AS stage, * FROM fetched_prices
), places AS (
    SELECT municipality_id, min(stage) AS place_since
    FROM (
        SELECT stage, municipality_id FROM production GROUP BY ALL
        HAVING count(DISTINCT regexp_replace(municipality_name, '[\s\v]*-[\s\v]*RS$', '')) = 1
    )
    GROUP BY ALL
), crops AS (
    SELECT crop_code, min(stage) AS crop_since
    FROM (SELECT stage, crop_code FROM production GROUP BY ALL HAVING count(DISTINCT crop_name) = 1)
    GROUP BY ALL
), harvests AS (
    SELECT crop_year, max(measure_value) FILTER (measure_code = 214) AS amount
    FROM production JOIN places USING (municipality_id) JOIN crops USING (crop_code)
    WHERE stage >= greatest(place_since, crop_since)
    GROUP BY stage, municipality_id, crop_year, crop_code
    QUALIFY stage = max(stage) OVER (PARTITION BY municipality_id, crop_year, crop_code)
), seasons AS (
    SELECT municipality_id, year(obs_date + INTERVAL 3 MONTH) AS season_year, sum(rain_mm) AS amount
    FROM weather JOIN places USING (municipality_id)
    WHERE stage >= place_since AND month(obs_date + INTERVAL 3 MONTH) <= 6
    GROUP BY stage, municipality_id, season_year
    QUALIFY stage = max(stage) OVER (PARTITION BY municipality_id, season_year)
), months AS (
    SELECT crop_code, last_day(price_date) AS price_month, round(avg(price), 10) AS amount
    FROM prices JOIN crops USING (crop_code)
    WHERE stage >= crop_since AND price IS NOT NULL AND price_date IS NOT NULL
    GROUP BY stage, crop_code, price_month
    QUALIFY stage = max(stage) OVER (PARTITION BY crop_code, price_month)
)
SELECT 'production' AS feed, crop_year::VARCHAR AS slice_key, fetched, reloaded,
       (SELECT count(*) FROM production WHERE stage = 2 AND crop_year = years.crop_year) AS raw_rows, facts.*
FROM years, (
    SELECT count(*) AS fact_rows, sum(amount)::DOUBLE AS fact_total FROM harvests WHERE crop_year = years.crop_year
) facts
UNION ALL
SELECT 'weather', municipality_id::VARCHAR, fetched, reloaded,
       (SELECT count(*) FROM weather WHERE stage = 2 AND municipality_id = sites.municipality_id), facts.*
FROM sites, (SELECT count(*), sum(amount)::DOUBLE FROM seasons WHERE municipality_id = sites.municipality_id) facts
UNION ALL
SELECT 'prices', series_id, fetched, reloaded,
       (SELECT count(*) FROM prices WHERE stage = 2 AND series_id = series.series_id), facts.*
FROM series, (SELECT count(*), sum(amount)::DOUBLE FROM months WHERE crop_code = series.crop_code) facts
