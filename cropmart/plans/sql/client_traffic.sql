-- uses: request_events
SELECT client_key, count(*) AS requests, count(*) FILTER (url_path = '/healthz') AS health_checks,
       count(*) FILTER (url_path <> '/healthz' AND NOT authorized) AS without_token,
       count(DISTINCT instance_name) AS instances, min(ts) AS first_ts, max(ts) AS last_ts
FROM request_events
GROUP BY ALL
