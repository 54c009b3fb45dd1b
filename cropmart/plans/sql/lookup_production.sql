-- uses: named_production
SELECT row_number() OVER (
           ORDER BY crop_year, icu_sort_key(municipality, 'en'), municipality_id, crop_code
       )::INT AS row_no,
       crop_year, municipality, crop,
       area_ha::DOUBLE AS area_ha, quantity_t::DOUBLE AS quantity_t, yield_kg_ha::DOUBLE AS yield_kg_ha
FROM named_production
WHERE municipality ILIKE '%serra%' AND crop ILIKE '%SOJA%'
QUALIFY row_no <= 500
