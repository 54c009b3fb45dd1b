-- uses: fetched_weather
SELECT * EXCLUDE (ingested_at), false AS reloaded
FROM raw_weather ANTI JOIN (SELECT municipality_id FROM weather_responses WHERE chosen) USING (municipality_id)
UNION ALL BY NAME
SELECT * EXCLUDE (payload_id, element_no), true AS reloaded
FROM fetched_weather
