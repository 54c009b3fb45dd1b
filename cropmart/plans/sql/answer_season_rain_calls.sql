-- uses: named_seasons
SELECT call_id,
       row_number() OVER (
           PARTITION BY call_id ORDER BY icu_sort_key(municipality, 'en'), municipality_id
       )::INT AS row_no,
       municipality, season_year, rain_mm::DOUBLE AS rain_mm, et0_mm::DOUBLE AS et0_mm
FROM (SELECT DISTINCT * FROM tool_calls WHERE tool_name = 'season_rain')
JOIN named_seasons ON season_year = asked_year AND municipality ILIKE ('%' || municipality_text || '%') ESCAPE '\'
QUALIFY row_no <= 500
