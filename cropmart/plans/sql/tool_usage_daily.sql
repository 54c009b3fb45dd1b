SELECT call_date, tool_name, sum(repeats)::BIGINT AS calls, count(*) AS distinct_arguments, max(repeats) AS most_repeats
FROM (
    SELECT (called_at AT TIME ZONE 'UTC')::DATE AS call_date, tool_name, count(DISTINCT call_id) AS repeats
    FROM tool_calls
    GROUP BY call_date, tool_name, municipality_text, crop_text, asked_year, start_year, end_year, question
)
GROUP BY ALL
