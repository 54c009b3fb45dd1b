-- uses: named_seasons
SELECT row_number() OVER (ORDER BY icu_sort_key(municipality, 'en'), municipality_id)::INT AS row_no,
       municipality, season_year, rain_mm::DOUBLE AS rain_mm, et0_mm::DOUBLE AS et0_mm
FROM named_seasons
WHERE municipality ILIKE '%SERRA%' AND season_year = 2022
QUALIFY row_no <= 500
