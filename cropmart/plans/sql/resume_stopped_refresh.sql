-- uses: refreshed_seasons
SELECT municipality_id, coalesce(raw_rows, 0) AS raw_rows, first_date, last_date, coalesce(seasons, 0) AS seasons,
       season_rain_mm
FROM (
    SELECT municipality_id, count(*) AS raw_rows, min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM reloaded_weather WHERE municipality_id IS NOT NULL GROUP BY ALL
) FULL JOIN (
    SELECT municipality_id, count(*) AS seasons, sum(rain_mm)::DOUBLE AS season_rain_mm
    FROM refreshed_seasons GROUP BY ALL
) USING (municipality_id)
