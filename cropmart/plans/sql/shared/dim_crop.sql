SELECT crop_code, any_value(crop_name) AS crop
FROM raw_production
WHERE crop_code IS NOT NULL
GROUP BY crop_code
HAVING count(DISTINCT crop_name) = 1
