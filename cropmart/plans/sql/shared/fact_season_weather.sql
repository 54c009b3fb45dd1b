-- uses: season_days
SELECT municipality_id, season_year, sum(rain_mm) AS rain_mm, sum(et0_mm) AS et0_mm
FROM season_days
GROUP BY ALL
