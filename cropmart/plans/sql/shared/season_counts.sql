-- uses: season_days
SELECT municipality_id, season_year,
       make_date(season_year, 4, 1) - make_date(season_year - 1, 10, 1) AS expected_days,
       count(DISTINCT obs_date) AS days_present,
       count(DISTINCT obs_date) FILTER (rain_mm IS NOT NULL) AS rain_days,
       count(DISTINCT obs_date) FILTER (et0_mm IS NOT NULL) AS et0_days,
       count(*) - days_present AS extra_rows,
       rain_days = expected_days AS is_complete
FROM season_days
GROUP BY municipality_id, season_year
