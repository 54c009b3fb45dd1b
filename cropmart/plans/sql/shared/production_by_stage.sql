-- uses: reloaded_production
-- Stage 1 is the raw table as given, 2 is that table reloaded, 3 is the reloaded rows alone, 4 is all fetched rows.
SELECT *, regexp_replace(municipality_name, '[\s\v]*-[\s\v]*RS$', '') AS municipality
FROM (
    SELECT 1 AS stage, * FROM raw_production
    UNION ALL BY NAME SELECT 2 AS stage, * FROM reloaded_production
    UNION ALL BY NAME SELECT 3 AS stage, * FROM reloaded_production WHERE reloaded
    UNION ALL BY NAME SELECT 4 AS stage, * FROM fetched_production
)
