-- uses: named_revenue
SELECT call_id,
       row_number() OVER (
           PARTITION BY call_id ORDER BY icu_sort_key(municipality, 'en'), municipality_id, crop_code
       )::INT AS row_no,
       municipality, crop_year, crop,
       yield_kg_ha::DOUBLE AS yield_kg_ha, harvest_price::DOUBLE AS harvest_price, revenue_ha::DOUBLE AS revenue_ha
FROM (SELECT DISTINCT * FROM tool_calls WHERE tool_name = 'revenue') JOIN named_revenue ON crop_year = asked_year
WHERE municipality ILIKE ('%' || municipality_text || '%') ESCAPE '\'
  AND crop ILIKE ('%' || crop_text || '%') ESCAPE '\'
QUALIFY row_no <= 500
