-- uses: fetched_production, answered_years
SELECT * EXCLUDE (ingested_at), false AS reloaded
FROM raw_production ANTI JOIN answered_years USING (crop_year)
UNION ALL BY NAME
SELECT * EXCLUDE (payload_id, element_no), true AS reloaded
FROM fetched_production
WHERE payload_id IN (SELECT payload_id FROM production_responses JOIN answered_years USING (crop_year))
