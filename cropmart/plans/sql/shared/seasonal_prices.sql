-- uses: named_prices
SELECT crop_code, crop, price_month, sign(total) * ((2 * abs(total) + step) // (2 * step)) / 100 AS mean_price
FROM (
    SELECT crop_code, crop, price_month, (sum(price) * 10000000000)::HUGEINT AS total, count(*) * 100000000 AS step
    FROM named_prices
    GROUP BY ALL
)
