-- uses: named_production
SELECT crop_year, crop, avg(yield_kg_ha) AS yield_kg_ha FROM named_production GROUP BY ALL HAVING count(yield_kg_ha) > 0
