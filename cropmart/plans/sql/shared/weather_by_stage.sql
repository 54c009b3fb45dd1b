-- uses: reloaded_weather
-- The in-season rows. Stage 1 is the raw table as given, 2 is that table reloaded, 4 is the fetched rows alone.
SELECT *, year(obs_date + INTERVAL 3 MONTH)::INT AS season_year
FROM (
    SELECT 1 AS stage, * FROM raw_weather
    UNION ALL BY NAME SELECT 2 AS stage, * FROM reloaded_weather
    UNION ALL BY NAME SELECT 4 AS stage, * FROM fetched_weather
)
WHERE month(obs_date + INTERVAL 3 MONTH) <= 6
