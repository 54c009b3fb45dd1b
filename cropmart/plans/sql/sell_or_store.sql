-- uses: fact_monthly_price, harvest_months
SELECT crop_code,
       (later.price_year - harvest.price_year) * 12 + later.price_month - harvest.price_month AS months_held,
       count(*) AS harvests, count(*) FILTER (later.price > harvest.price) AS harvests_gained,
       avg(later.price / harvest.price) AS mean_ratio, min(later.price / harvest.price) AS worst_ratio
FROM fact_monthly_price AS harvest
JOIN harvest_months USING (crop_code, price_month)
JOIN fact_monthly_price AS later USING (crop_code)
WHERE harvest.price > 0 AND months_held BETWEEN 1 AND 11
GROUP BY ALL
