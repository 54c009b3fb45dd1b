-- uses: season_days
SELECT municipality_id, season_year, sum(rain_mm)::DOUBLE AS rain_mm, sum(et0_mm)::DOUBLE AS et0_mm,
       count(*) AS rows_seen, max(obs_date) AS last_date
FROM season_days
GROUP BY ALL
