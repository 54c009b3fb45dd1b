SELECT *, median(price_per_kg) OVER same_month AS median_per_kg, count(*) OVER same_month AS series_count
FROM (
    SELECT series_id, crop_code, year(price_date)::INT AS price_year, month(price_date)::INT AS price_month,
           sum(price) / sum(bag_kg) AS price_per_kg
    FROM raw_prices
    WHERE series_id IS NOT NULL AND crop_code IS NOT NULL AND price_date IS NOT NULL AND price > 0 AND bag_kg > 0
    GROUP BY ALL
)
WINDOW same_month AS (PARTITION BY crop_code, price_year, price_month)
QUALIFY series_count >= 3 AND round(abs(price_per_kg / median_per_kg - 1), 13) > 0.25
