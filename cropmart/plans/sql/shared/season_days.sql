-- Three months later, an October-to-March season is the first half of the year that labels it.
SELECT *, year(obs_date + INTERVAL 3 MONTH)::INT AS season_year
FROM raw_weather
WHERE municipality_id IS NOT NULL AND month(obs_date + INTERVAL 3 MONTH) <= 6
