-- uses: named_revenue
SELECT crop_year, crop, (sign(cents) * ((2 * abs(cents) + step) // (2 * step)))::DOUBLE AS revenue_ha
FROM (
    SELECT crop_year, crop, (sum(revenue_ha) * 100)::HUGEINT AS cents, nullif(count(revenue_ha), 0) * 100 AS step
    FROM named_revenue
    GROUP BY ALL
)
