WITH daily AS (
    SELECT municipality_id, obs_date, max(rain_mm) AS rain_mm
    FROM raw_weather
    WHERE municipality_id IS NOT NULL AND obs_date IS NOT NULL AND rain_mm IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT municipality_id, obs_date, sum(rain_mm) OVER last_days AS total
    FROM daily
    WINDOW last_days AS (PARTITION BY municipality_id ORDER BY obs_date ROWS 29 PRECEDING)
    QUALIFY count(*) OVER last_days = 30 AND obs_date - min(obs_date) OVER last_days = 29
), months AS (
    SELECT municipality_id, year(obs_date) AS past_year, month(obs_date) AS past_month,
           min(total) AS low, max(total) AS high
    FROM totals
    GROUP BY ALL
), flagged AS (
    SELECT municipality_id, obs_date, total,
           CASE WHEN total < min(low) THEN 'dry' WHEN total > max(high) THEN 'wet' END AS kind
    FROM totals JOIN months USING (municipality_id)
    WHERE past_month = month(obs_date) AND past_year < year(obs_date)
    GROUP BY municipality_id, obs_date, total
    HAVING count(*) >= 3 AND kind IS NOT NULL
)
SELECT municipality_id, kind, min(obs_date) AS first_date, max(obs_date) AS last_date,
       if(kind = 'dry', min(total), max(total))::DOUBLE AS extreme_mm
FROM (
    SELECT *, obs_date - row_number() OVER (PARTITION BY municipality_id, kind ORDER BY obs_date)::INT AS run
    FROM flagged
)
GROUP BY municipality_id, kind, run
