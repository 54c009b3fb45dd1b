-- uses: named_revenue
SELECT coalesce(crop_code::VARCHAR, 'all') AS crop_key, coalesce(crop_year::VARCHAR, 'all') AS year_key,
       count(*) AS facts, sum(area_ha)::DOUBLE AS area_ha, sum(area_ha * revenue_ha)::DOUBLE AS gross_value,
       gross_value / sum(area_ha) AS weighted_revenue_ha
FROM named_revenue JOIN fact_production USING (municipality_id, crop_year, crop_code)
WHERE revenue_ha IS NOT NULL AND area_ha > 0
GROUP BY CUBE (crop_code, crop_year)
HAVING count(*) > 0
