-- uses: named_production, named_seasons, named_prices, named_revenue
WITH calls AS (
    SELECT DISTINCT call_id, tool_name,
           tool_name <> 'prices' AS takes_place, '%' || municipality_text || '%' AS place_pattern,
           tool_name <> 'season_rain' AS takes_crop, '%' || crop_text || '%' AS crop_pattern,
           CASE tool_name WHEN 'prices' THEN start_year WHEN 'production' THEN coalesce(asked_year, -2147483648)
                ELSE asked_year END AS first_year,
           CASE tool_name WHEN 'prices' THEN end_year WHEN 'production' THEN coalesce(asked_year, 2147483647)
                ELSE asked_year END AS last_year
    FROM tool_calls
    WHERE tool_name IN ('production', 'season_rain', 'prices', 'revenue')
), places AS (
    SELECT call_id, first_year, last_year, municipality_id, municipality ILIKE place_pattern ESCAPE '\' AS place_typed
    FROM calls, dim_municipality
    WHERE takes_place AND (place_typed OR strip_accents(municipality) ILIKE strip_accents(place_pattern) ESCAPE '\')
), crops AS (
    SELECT call_id, first_year, last_year, crop_code, crop ILIKE crop_pattern ESCAPE '\' AS crop_typed
    FROM calls, dim_crop
    WHERE takes_crop AND (crop_typed OR strip_accents(crop) ILIKE strip_accents(crop_pattern) ESCAPE '\')
), plots AS (
    SELECT * FROM places JOIN crops USING (call_id, first_year, last_year) WHERE place_typed AND crop_typed
), rains AS (
    SELECT call_id, bool_or(season_year BETWEEN first_year AND last_year) AS season_rain
    FROM places JOIN named_seasons USING (municipality_id) WHERE place_typed GROUP BY ALL
), quotes AS (
    SELECT call_id, bool_or(price_year BETWEEN first_year AND last_year) AS prices
    FROM crops JOIN named_prices USING (crop_code) WHERE crop_typed GROUP BY ALL
), harvests AS (
    SELECT call_id, bool_or(crop_year BETWEEN first_year AND last_year) AS production,
           bool_or(crop_year = first_year AND yield_kg_ha IS NOT NULL) AS has_yield
    FROM plots JOIN named_production USING (municipality_id, crop_code) GROUP BY ALL
), revenues AS (
    SELECT call_id, bool_or(crop_year = first_year) AS revenue
    FROM plots JOIN named_revenue USING (municipality_id, crop_code) GROUP BY ALL
)
SELECT call_id, tool_name,
       CASE WHEN first_year IS NULL OR last_year IS NULL OR (takes_place AND place_pattern IS NULL)
                 OR (takes_crop AND crop_pattern IS NULL) THEN 'missing_argument'
            WHEN first_year > last_year THEN 'reversed_years'
            WHEN takes_place AND any_place IS NULL THEN 'unknown_municipality'
            WHEN takes_crop AND any_crop IS NULL THEN 'unknown_crop'
            WHEN NOT any_place OR NOT any_crop THEN 'lost_accents'
            WHEN tool_name = 'season_rain' AND season_rain IS NULL THEN 'no_weather'
            WHEN tool_name IN ('prices', 'revenue') AND prices IS NULL THEN 'no_prices'
            WHEN tool_name IN ('production', 'revenue') AND production IS NULL THEN 'no_production'
            WHEN tool_name = 'revenue' AND has_yield THEN 'no_harvest_price'
            WHEN tool_name = 'revenue' AND production THEN 'no_yield'
            ELSE 'year_without_data' END AS reason
FROM calls
LEFT JOIN (SELECT call_id, bool_or(place_typed) AS any_place FROM places GROUP BY ALL) USING (call_id)
LEFT JOIN (SELECT call_id, bool_or(crop_typed) AS any_crop FROM crops GROUP BY ALL) USING (call_id)
LEFT JOIN rains USING (call_id)
LEFT JOIN quotes USING (call_id)
LEFT JOIN harvests USING (call_id)
LEFT JOIN revenues USING (call_id)
WHERE CASE tool_name WHEN 'production' THEN production WHEN 'season_rain' THEN season_rain WHEN 'prices' THEN prices
           ELSE revenue END IS NOT TRUE
