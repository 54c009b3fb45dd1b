SELECT municipality_id, regexp_replace(municipality_name, '[\s\v]*-[\s\v]*RS$', '') AS municipality
FROM raw_production
WHERE municipality_id IS NOT NULL
