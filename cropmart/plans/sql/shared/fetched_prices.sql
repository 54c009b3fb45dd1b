-- uses: price_responses
SELECT payload_id, element_no, series_id, crop_code, price_date, price, bag_kg
FROM price_elements JOIN price_series USING (series_id)
WHERE payload_id IN (SELECT payload_id FROM price_responses WHERE chosen)
