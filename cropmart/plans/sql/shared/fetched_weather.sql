-- uses: weather_responses
SELECT * EXCLUDE (spoiled)
FROM weather_elements
WHERE payload_id IN (SELECT payload_id FROM weather_responses WHERE chosen)
