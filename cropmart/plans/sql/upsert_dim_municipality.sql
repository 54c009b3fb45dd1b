-- uses: municipalities_by_stage
SELECT municipality_id, coalesce(incoming, previous_name) AS municipality, 'RS' AS state_code,
       CASE WHEN previous_name IS NULL THEN 'inserted' WHEN incoming IS NULL THEN 'kept'
            WHEN incoming = previous_name THEN 'unchanged' ELSE 'updated' END AS change_kind,
       previous_name
FROM (
    SELECT municipality_id, max(municipality) FILTER (stage = 1) AS previous_name,
           max(municipality) FILTER (stage = 4) AS incoming
    FROM municipalities_by_stage
    WHERE stage IN (1, 4)
    GROUP BY ALL
)
