-- uses: seasonal_prices, harvest_months
SELECT row_number() OVER (ORDER BY icu_sort_key(crop, 'en'), price_month, crop_code) AS row_no,
       price_month, crop, mean_price, harvest_months.crop_code IS NOT NULL AS is_harvest
FROM seasonal_prices LEFT JOIN harvest_months USING (crop_code, price_month)
