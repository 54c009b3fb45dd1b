WITH directed AS (
    SELECT *
    FROM (
        SELECT question_id, NULL AS entry_id, embedding::DOUBLE[] AS vector FROM search_questions
        UNION ALL SELECT NULL, entry_id, embedding::DOUBLE[] FROM dictionary_entries
    )
    WHERE len(vector) = 384 AND len(list_filter(vector, lambda x: isfinite(x))) = 384
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
)
SELECT asked.question_id,
       row_number() OVER (PARTITION BY asked.question_id ORDER BY similarity DESC NULLS LAST, best.entry_id)::INT
           AS rank_no,
       best.entry_id, object_name, description, round(similarity, 3) AS score
FROM (FROM directed WHERE question_id IS NOT NULL) AS asked, LATERAL (
    SELECT entry_id, object_name, description, list_cosine_similarity(asked.vector, offered.vector) AS similarity
    FROM dictionary_entries LEFT JOIN directed AS offered USING (entry_id)
    ORDER BY similarity DESC NULLS LAST, entry_id
    LIMIT 5
) AS best
