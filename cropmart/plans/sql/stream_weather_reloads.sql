-- uses: weather_responses
SELECT municipality_id, payload_id, count(element_no) AS raw_rows, min(obs_date) AS first_date,
       max(obs_date) AS last_date, sum(rain_mm)::DOUBLE AS rain_mm
FROM weather_responses LEFT JOIN weather_elements USING (municipality_id, payload_id)
WHERE chosen
GROUP BY ALL
