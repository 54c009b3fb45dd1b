-- uses: fact_revenue
SELECT * REPLACE (
    yield_kg_ha::DOUBLE AS yield_kg_ha, harvest_price::DOUBLE AS harvest_price, revenue_ha::DOUBLE AS revenue_ha
)
FROM fact_revenue
