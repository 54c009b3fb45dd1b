SELECT municipality_id, body IS NOT NULL AS fetched, strlen(body) AS byte_count, sha256(body) AS body_sha256
FROM weather_sites LEFT JOIN (
    SELECT municipality_id, if(http_status = 200, nullif(body, ''), NULL) AS body
    FROM weather_payloads
    QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY fetched_at DESC, payload_id DESC) = 1
) USING (municipality_id)
