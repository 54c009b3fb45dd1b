-- uses: season_days
WITH days AS (
    SELECT municipality_id, season_year, obs_date, max(rain_mm) AS rain, max(et0_mm) AS et0
    FROM season_days GROUP BY ALL
),
spells AS (
    SELECT municipality_id, season_year, count(*) AS dry_days
    FROM (
        SELECT *, obs_date - row_number() OVER (PARTITION BY municipality_id ORDER BY obs_date)::INT AS spell
        FROM days WHERE rain < 1
    )
    GROUP BY municipality_id, season_year, spell
),
deficits AS (
    SELECT municipality_id, season_year,
           list_reduce(
               list([(coalesce(et0 - rain, 0)::DECIMAL(30, 6) * 1000000)::HUGEINT, 0] ORDER BY obs_date),
               lambda so_far, day: [greatest(so_far[1] + day[1], 0), greatest(so_far[1] + day[1], so_far[2])],
               [0, 0]::HUGEINT[]
           )[2] / 1000000 AS peak_deficit_mm
    FROM days GROUP BY municipality_id, season_year
)
SELECT municipality_id, season_year, coalesce(max(dry_days), 0)::INT AS longest_dry_days, peak_deficit_mm
FROM deficits LEFT JOIN spells USING (municipality_id, season_year)
GROUP BY ALL
