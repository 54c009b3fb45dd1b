-- uses: price_elements
SELECT *,
       fault IS NULL AND row_number() OVER (
           PARTITION BY series_id, fault ORDER BY fetched_at DESC, payload_id DESC
       ) = 1 AS chosen
FROM (
    SELECT payload_id, series_id, fetched_at, coalesce(size, 0) AS size,
           CASE WHEN series_id NOT IN (SELECT series_id FROM price_series) THEN 'unknown_series'
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_valid(body) IS NOT TRUE THEN 'invalid_json'
                WHEN spoiled OR json_type(TRY_CAST(body AS JSON)) <> 'OBJECT' THEN 'bad_content' END AS fault
    FROM price_payloads LEFT JOIN (
        SELECT payload_id, count(*) AS size, bool_or(spoiled) AS spoiled FROM price_elements GROUP BY ALL
    ) USING (payload_id)
)
