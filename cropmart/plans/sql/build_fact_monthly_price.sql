-- uses: fact_monthly_price
SELECT * REPLACE (price::DOUBLE AS price) FROM fact_monthly_price
