SELECT payload_id, element_no, series_id,
       TRY_CAST(regexp_extract(point ->> 'VALDATA', '^\d{4}-\d\d-\d\d') AS DATE) AS price_date,
       TRY_CAST((point -> 'VALVALOR')::VARCHAR AS DECIMAL(18, 6)) AS price,
       price_date IS NULL OR (price IS NULL AND (point ->> 'VALVALOR') IS NOT NULL) AS spoiled
FROM (
    SELECT payload_id, series_id, generate_subscripts(points, 1)::INT AS element_no, unnest(points) AS point
    FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.value[*]') AS points FROM price_payloads)
)
WHERE (point ->> 'VALDATA') <> '' AND regexp_extract(point ->> 'VALDATA', '^\d{4}') NOT BETWEEN '0000' AND '2011'
