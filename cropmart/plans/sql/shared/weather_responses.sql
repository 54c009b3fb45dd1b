-- uses: weather_elements
SELECT *,
       fault IS NULL AND row_number() OVER (
           PARTITION BY municipality_id, fault ORDER BY fetched_at DESC, payload_id DESC
       ) = 1 AS chosen
FROM (
    SELECT payload_id, municipality_id, fetched_at, coalesce(size, 0) AS size,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_valid(body) IS NOT TRUE THEN 'invalid_json'
                WHEN spoiled OR json_type(TRY_CAST(body AS JSON)) <> 'OBJECT' THEN 'bad_content' END AS fault
    FROM weather_payloads LEFT JOIN (
        SELECT payload_id, count(*) AS size, bool_or(spoiled) AS spoiled FROM weather_elements GROUP BY ALL
    ) USING (payload_id)
)
