-- uses: reloaded_prices
-- The priced rows. Stage 1 is the raw table as given, 2 is that table reloaded, 4 is the fetched rows alone.
SELECT *
FROM (
    SELECT 1 AS stage, * FROM raw_prices
    UNION ALL BY NAME SELECT 2 AS stage, * FROM reloaded_prices
    UNION ALL BY NAME SELECT 4 AS stage, * FROM fetched_prices
)
WHERE price IS NOT NULL
