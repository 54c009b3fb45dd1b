-- uses: named_seasons, fact_production
SELECT municipality_id, municipality, crop_year, rain_mm, yield_kg_ha
FROM named_seasons JOIN fact_production USING (municipality_id)
WHERE crop_year = season_year AND crop_code = 40124
