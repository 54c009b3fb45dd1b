-- uses: fact_production, dim_municipality
SELECT municipality_id, municipality, crop_year, sum(rain_mm)::DOUBLE AS rain_mm, sum(et0_mm)::DOUBLE AS et0_mm,
       yield_kg_ha::DOUBLE AS yield_kg_ha
FROM raw_weather JOIN dim_municipality USING (municipality_id) JOIN fact_production USING (municipality_id)
WHERE crop_code = 40127 AND crop_year = year(obs_date) AND month(obs_date) BETWEEN 5 AND 9
GROUP BY ALL
