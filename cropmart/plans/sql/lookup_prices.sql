-- uses: named_prices
SELECT row_number() OVER (ORDER BY price_year, price_month, crop_code)::INT AS row_no,
       crop, price_year, price_month, price::DOUBLE AS price, bag_kg
FROM named_prices
WHERE crop ILIKE '%GRÃO%' AND price_year BETWEEN 2016 AND 2022
QUALIFY row_no <= 500
