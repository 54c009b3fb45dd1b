-- uses: fetched_prices
SELECT * EXCLUDE (ingested_at), false AS reloaded
FROM raw_prices ANTI JOIN (SELECT series_id FROM price_responses WHERE chosen) USING (series_id)
UNION ALL BY NAME
SELECT * EXCLUDE (payload_id, element_no), true AS reloaded
FROM fetched_prices
