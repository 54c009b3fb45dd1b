SELECT entry_id,
       CASE WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384 THEN 'stored'
            ELSE 'rejected' END AS verdict,
       len(embedding)::INT AS dimensions,
       CASE WHEN verdict = 'stored'
            THEN list_sum(list_transform(embedding, lambda x: abs(x::DOUBLE * 1000000)::BIGINT))::BIGINT
       END AS abs_millionths
FROM dictionary_entries
