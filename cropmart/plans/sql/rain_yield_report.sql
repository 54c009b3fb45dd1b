-- uses: rain_and_yield
SELECT row_number() OVER (ORDER BY icu_sort_key(municipality, 'en'), crop_year, municipality_id) AS row_no,
       crop_year, municipality, rain_mm::DOUBLE AS rain_mm, yield_kg_ha::DOUBLE AS yield_kg_ha
FROM rain_and_yield
