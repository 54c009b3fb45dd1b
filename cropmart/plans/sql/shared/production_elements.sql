SELECT payload_id, (place - 1)::INT AS element_no,
       TRY_CAST(regexp_extract(record ->> 'D1C', '^\s*[+-]?\d+\s*$') AS BIGINT) AS municipality_id,
       record ->> 'D1N' AS municipality_name,
       TRY_CAST(regexp_extract(record ->> 'D3C', '^\s*[+-]?\d+\s*$') AS INT) AS crop_year,
       TRY_CAST(regexp_extract(record ->> 'D4C', '^\s*[+-]?\d+\s*$') AS INT) AS crop_code,
       record ->> 'D4N' AS crop_name,
       TRY_CAST(regexp_extract(record ->> 'D2C', '^\s*[+-]?\d+\s*$') AS INT) AS measure_code,
       record ->> 'D2N' AS measure_name,
       record ->> 'MN' AS unit_name,
       TRY_CAST(
           regexp_extract(record ->> 'V', '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DECIMAL(18, 6)
       ) AS measure_value
FROM (
    SELECT payload_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (SELECT payload_id, json_extract(TRY_CAST(body AS JSON), '$[*]') AS records FROM production_payloads)
)
WHERE place > 1
