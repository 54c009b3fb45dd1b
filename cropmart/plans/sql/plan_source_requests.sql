SELECT 'production' AS feed, year::VARCHAR AS slice_key,
       '/values/t/5457/n6/in%20n3%2043/v/214,216,112/p/' || year || '/c782/40124,40122,40127,40102' AS request_path
FROM generate_series(2013, 2023) AS years(year)
UNION ALL BY NAME
SELECT 'weather' AS feed, municipality_id::VARCHAR AS slice_key, '/v1/archive' AS request_path, latitude, longitude,
       DATE '2012-01-01' AS start_date, DATE '2023-12-31' AS end_date,
       'precipitation_sum,et0_fao_evapotranspiration' AS daily, 'America/Sao_Paulo' AS time_zone
FROM weather_sites
UNION ALL BY NAME
SELECT 'prices' AS feed, series_id AS slice_key,
       '/api/odata4/ValoresSerie(SERCODIGO=''' || series_id || ''')' AS request_path
FROM price_series
