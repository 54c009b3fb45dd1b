-- uses: request_events
WITH wakings AS (
    SELECT instance_name, ts AS woke_at
    FROM request_events
    QUALIFY coalesce(ts >= lag(ts) OVER (PARTITION BY instance_name ORDER BY ts) + INTERVAL 15 MINUTE, true)
)
SELECT wakings.instance_name, woke_at, max(ts) + INTERVAL 15 MINUTE AS slept_at,
       (epoch_us(slept_at) - epoch_us(woke_at)) / 1000000 AS awake_seconds,
       count(*) AS requests, bool_and(url_path = '/healthz') AS health_only
FROM request_events ASOF JOIN wakings ON request_events.instance_name = wakings.instance_name AND ts >= woke_at
GROUP BY wakings.instance_name, woke_at
