-- uses: production_responses, weather_responses, price_responses
SELECT feed, payload_id,
       coalesce(fault, CASE WHEN NOT chosen THEN 'superseded' WHEN size = 0 THEN 'empty' ELSE 'ready' END) AS verdict,
       if(chosen, size, NULL) AS row_count
FROM (
    SELECT 'production' AS feed, * FROM production_responses
    UNION ALL BY NAME SELECT 'weather' AS feed, * FROM weather_responses
    UNION ALL BY NAME SELECT 'prices' AS feed, * FROM price_responses
)
