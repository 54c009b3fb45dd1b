-- uses: named_prices
SELECT call_id,
       row_number() OVER (PARTITION BY call_id ORDER BY price_year, price_month, crop_code)::INT AS row_no,
       crop, price_year, price_month, price::DOUBLE AS price, bag_kg
FROM (SELECT DISTINCT * FROM tool_calls WHERE tool_name = 'prices')
JOIN named_prices ON price_year BETWEEN start_year AND end_year AND crop ILIKE ('%' || crop_text || '%') ESCAPE '\'
QUALIFY row_no <= 500
