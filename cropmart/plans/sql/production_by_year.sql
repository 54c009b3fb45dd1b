-- uses: named_production
SELECT crop_year, crop, sum(quantity_t)::DOUBLE AS production_t FROM named_production GROUP BY ALL
