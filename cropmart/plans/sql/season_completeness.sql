-- uses: season_counts
SELECT * REPLACE (
    expected_days::INT AS expected_days, days_present::INT AS days_present,
    rain_days::INT AS rain_days, et0_days::INT AS et0_days
)
FROM season_counts
