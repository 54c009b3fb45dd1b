-- uses: production_by_stage
SELECT stage, crop_code, any_value(crop_name) AS crop
FROM production_by_stage
WHERE crop_code IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT crop_name) = 1
