SELECT payload_id, element_no, municipality_id,
       TRY_CAST(regexp_extract(day ->> '$', '^\d{4}-\d\d-\d\d$') AS DATE) AS obs_date,
       TRY_CAST(rain::VARCHAR AS DECIMAL(18, 6)) AS rain_mm,
       TRY_CAST(et0::VARCHAR AS DECIMAL(18, 6)) AS et0_mm,
       obs_date IS NULL OR element_no > measured
           OR (rain_mm IS NULL AND json_type(rain) <> 'NULL')
           OR (et0_mm IS NULL AND json_type(et0) <> 'NULL') AS spoiled
FROM (
    SELECT payload_id, municipality_id, least(len(rains), len(et0s)) AS measured,
           generate_subscripts(days, 1)::INT AS element_no,
           unnest(days) AS day, unnest(rains) AS rain, unnest(et0s) AS et0
    FROM (
        SELECT payload_id, municipality_id, TRY_CAST(body AS JSON) AS document,
               json_extract(document, '$.daily.time[*]') AS days,
               json_extract(document, '$.daily.precipitation_sum[*]') AS rains,
               json_extract(document, '$.daily.et0_fao_evapotranspiration[*]') AS et0s
        FROM weather_payloads
    )
)
WHERE element_no IS NOT NULL
