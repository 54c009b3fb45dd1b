-- uses: production_elements
SELECT *,
       fault IS NULL AND row_number() OVER (
           PARTITION BY territory_id, crop_year, fault ORDER BY fetched_at DESC, payload_id DESC
       ) = 1 AS chosen
FROM (
    SELECT payload_id, territory_id, crop_year, fetched_at, coalesce(size, 0) AS size,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_valid(body) IS NOT TRUE THEN 'invalid_json'
                WHEN spoiled THEN 'bad_content' END AS fault
    FROM production_payloads LEFT JOIN (
        SELECT payload_id, count(*) AS size,
               bool_or(municipality_id IS NULL OR crop_year IS NULL OR crop_code IS NULL OR measure_code IS NULL)
                   AS spoiled
        FROM production_elements
        GROUP BY ALL
    ) USING (payload_id)
)
