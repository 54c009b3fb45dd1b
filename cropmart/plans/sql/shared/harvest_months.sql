SELECT * FROM (VALUES (40124, 4), (40122, 5), (40127, 10)) AS calendar(crop_code, price_month)
