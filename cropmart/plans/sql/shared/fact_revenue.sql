-- uses: fact_production, fact_monthly_price, harvest_months
SELECT * EXCLUDE (gross, step),
       (sign(gross) * sign(bag_kg) * ((2 * abs(gross) + step) // (2 * step)))::DECIMAL(27, 0) * 0.01 AS revenue_ha
FROM (
    SELECT municipality_id, crop_year, crop_code, yield_kg_ha, price AS harvest_price, bag_kg,
           (yield_kg_ha::DECIMAL(30, 6) * 1000000)::HUGEINT * (price * 10000000000)::HUGEINT AS gross,
           abs(nullif(bag_kg, 0)::HUGEINT) * 100000000000000 AS step
    FROM fact_monthly_price JOIN harvest_months USING (crop_code, price_month) JOIN fact_production USING (crop_code)
    WHERE price_year = crop_year AND yield_kg_ha IS NOT NULL
)
