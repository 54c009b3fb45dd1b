-- uses: named_production
SELECT row_number() OVER (
           ORDER BY sum(quantity_t) DESC, icu_sort_key(municipality, 'en'), municipality
       )::INT AS rank_no,
       municipality, sum(quantity_t)::DOUBLE AS production_t
FROM named_production
WHERE crop = 'Soja (em grão)' AND quantity_t IS NOT NULL AND crop_year = (SELECT max(crop_year) FROM named_production)
GROUP BY municipality
QUALIFY rank_no <= 10
