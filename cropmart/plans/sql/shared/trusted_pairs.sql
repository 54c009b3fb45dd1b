-- uses: rain_and_yield, season_counts
SELECT municipality_id, crop_year, rain_mm, yield_kg_ha
FROM rain_and_yield JOIN season_counts USING (municipality_id)
WHERE season_year = crop_year AND is_complete AND yield_kg_ha IS NOT NULL
