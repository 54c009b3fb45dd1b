-- uses: named_production
SELECT call_id,
       row_number() OVER (
           PARTITION BY call_id ORDER BY crop_year, icu_sort_key(municipality, 'en'), municipality_id, crop_code
       )::INT AS row_no,
       crop_year, municipality, crop,
       area_ha::DOUBLE AS area_ha, quantity_t::DOUBLE AS quantity_t, yield_kg_ha::DOUBLE AS yield_kg_ha
FROM (
    SELECT DISTINCT call_id, crop_text, asked_year, municipality_id
    FROM tool_calls JOIN dim_municipality ON municipality ILIKE ('%' || municipality_text || '%') ESCAPE '\'
    WHERE tool_name = 'production'
) JOIN named_production USING (municipality_id)
WHERE crop ILIKE ('%' || crop_text || '%') ESCAPE '\' AND crop_year = coalesce(asked_year, crop_year)
QUALIFY row_no <= 500
