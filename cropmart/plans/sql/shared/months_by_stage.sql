-- uses: prices_by_stage
SELECT stage, crop_code, year(price_date)::INT AS price_year, month(price_date)::INT AS price_month,
       round(avg(price), 10) AS price, max(bag_kg) AS bag_kg
FROM prices_by_stage
WHERE crop_code IS NOT NULL AND price_date IS NOT NULL
GROUP BY ALL
