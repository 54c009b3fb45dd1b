-- DuckDB divides decimals as doubles, so means are rounded in whole numbers: (2n + d) // 2d.
SELECT crop_code, price_year, price_month,
       (sign(total) * ((2 * abs(total) + quotes) // (2 * quotes)))::DECIMAL(27, 0) * 0.0000000001 AS price, bag_kg
FROM (
    SELECT crop_code, year(price_date)::INT AS price_year, month(price_date)::INT AS price_month,
           (sum(price) * 10000000000)::HUGEINT AS total, count(*) AS quotes, max(bag_kg) AS bag_kg
    FROM raw_prices
    WHERE crop_code IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
