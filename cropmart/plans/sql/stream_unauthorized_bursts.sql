-- uses: request_events
SELECT client_key, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
       count(DISTINCT url_path) AS paths
FROM request_events
WHERE NOT is_late AND NOT authorized AND url_path <> '/healthz'
GROUP BY ALL
HAVING count(*) >= 20
