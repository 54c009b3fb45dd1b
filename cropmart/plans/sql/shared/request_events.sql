SELECT DISTINCT event_id, ts, instance_name, url_path, coalesce(authorized, false) AS authorized,
       received_at > ts + INTERVAL 10 MINUTE AS is_late,
       coalesce(
           nullif(regexp_replace(split_part(forwarded_for, ',', 1), '^[\s\v]+|[\s\v]+$', '', 'g'), ''),
           peer,
           'desconhecido'
       ) AS client_key
FROM request_log
