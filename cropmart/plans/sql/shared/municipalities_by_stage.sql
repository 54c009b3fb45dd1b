-- uses: production_by_stage
SELECT stage, municipality_id, any_value(municipality) AS municipality
FROM production_by_stage
WHERE municipality_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT municipality) = 1
