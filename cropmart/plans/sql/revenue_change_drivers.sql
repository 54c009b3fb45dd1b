-- uses: named_revenue
SELECT municipality_id, crop_code, later.crop_year,
       later.yield_kg_ha / earlier.yield_kg_ha AS yield_ratio,
       (later.harvest_price / later.bag_kg) / (earlier.harvest_price / earlier.bag_kg) AS price_ratio,
       later.revenue_ha / earlier.revenue_ha AS revenue_ratio,
       later.yield_kg_ha < earlier.yield_kg_ha AND price_ratio > 1 + 1e-15 AS cushioned
FROM named_revenue AS later JOIN named_revenue AS earlier USING (municipality_id, crop_code)
WHERE later.crop_year = earlier.crop_year + 1 AND later.revenue_ha IS NOT NULL AND earlier.revenue_ha > 0
