-- uses: harvests_by_stage, seasons_by_stage, months_by_stage
WITH passes(pass, stage) AS (VALUES (0, 4), (1, 1)),
bad_names AS (
    SELECT stage FROM production_by_stage WHERE municipality_id IS NOT NULL GROUP BY stage, municipality_id
    HAVING count(DISTINCT municipality) > 1 OR count(municipality) < count(*)
    UNION ALL
    SELECT stage FROM production_by_stage WHERE crop_code IS NOT NULL GROUP BY stage, crop_code
    HAVING count(DISTINCT crop_name) > 1 OR count(crop_name) < count(*)
),
members AS (
    SELECT DISTINCT pass AS since, municipality_id AS known_municipality, crop_code AS known_crop
    FROM production_by_stage JOIN passes USING (stage) ANTI JOIN bad_names USING (stage)
),
offences AS (
    SELECT 1 AS step, stage FROM bad_names
    UNION ALL
    SELECT 2, stage FROM weather_by_stage JOIN passes USING (stage)
    WHERE NOT EXISTS (FROM members WHERE known_municipality = municipality_id AND since <= pass)
    UNION ALL
    SELECT 3, stage FROM prices_by_stage JOIN passes USING (stage)
    WHERE price_date IS NULL OR NOT EXISTS (FROM members WHERE known_crop = crop_code AND since <= pass)
),
attempts AS (
    SELECT load_no, feed, step, stage, count(offences.step) AS violations
    FROM (
        VALUES (1, 'production', 1, 4), (2, 'weather', 2, 4), (3, 'prices', 3, 4),
               (4, 'production', 1, 1), (5, 'weather', 2, 1), (6, 'prices', 3, 1)
    ) AS planned(load_no, feed, step, stage) LEFT JOIN offences USING (step, stage)
    GROUP BY ALL
),
stored AS (
    SELECT step AS stored_step, min(load_no) AS since
    FROM (
        SELECT 1 AS step, stage, [municipality_id, crop_year, crop_code] AS key FROM harvests_by_stage
        UNION ALL SELECT 2, stage, [municipality_id, season_year] FROM seasons_by_stage
        UNION ALL SELECT 3, stage, [crop_code, price_year, price_month] FROM months_by_stage
    ) JOIN attempts USING (step, stage)
    WHERE violations = 0
    GROUP BY step, key
)
SELECT load_no, feed, violations, violations = 0 AS committed,
       (SELECT count(*) FROM stored WHERE stored_step = step AND since <= load_no) AS fact_rows
FROM attempts
