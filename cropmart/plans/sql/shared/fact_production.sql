SELECT municipality_id, crop_year, crop_code,
       max(if(measure_code = 216, measure_value, NULL)) AS area_ha,
       max(if(measure_code = 214, measure_value, NULL)) AS quantity_t,
       max(if(measure_code = 112, measure_value, NULL)) AS yield_kg_ha
FROM raw_production
WHERE municipality_id IS NOT NULL AND crop_year IS NOT NULL AND crop_code IS NOT NULL
GROUP BY ALL
