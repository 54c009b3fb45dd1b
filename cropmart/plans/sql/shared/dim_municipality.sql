-- uses: municipality_names
SELECT municipality_id, any_value(municipality) AS municipality, 'RS' AS state_code
FROM municipality_names
GROUP BY municipality_id
HAVING count(DISTINCT municipality) = 1
