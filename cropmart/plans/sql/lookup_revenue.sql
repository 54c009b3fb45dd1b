-- uses: named_revenue
SELECT row_number() OVER (ORDER BY icu_sort_key(municipality, 'en'), municipality_id, crop_code)::INT AS row_no,
       municipality, crop_year, crop,
       yield_kg_ha::DOUBLE AS yield_kg_ha, harvest_price::DOUBLE AS harvest_price, revenue_ha::DOUBLE AS revenue_ha
FROM named_revenue
WHERE municipality ILIKE '%s_rra%' AND crop ILIKE '%milho%' AND crop_year = 2022
QUALIFY row_no <= 500
