-- uses: production_responses
SELECT crop_year
FROM production_responses
GROUP BY crop_year
HAVING count(DISTINCT territory_id) = count(*) FILTER (chosen)
