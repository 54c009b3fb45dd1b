-- uses: production_responses
SELECT * FROM production_elements WHERE payload_id IN (SELECT payload_id FROM production_responses WHERE chosen)
