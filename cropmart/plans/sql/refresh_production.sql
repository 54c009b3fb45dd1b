-- uses: municipalities_by_stage, crops_by_stage, harvests_by_stage
SELECT municipality_id, crop_year, crop_code, municipality, crop,
       area_ha::DOUBLE AS area_ha, quantity_t::DOUBLE AS quantity_t, yield_kg_ha::DOUBLE AS yield_kg_ha
FROM harvests_by_stage
JOIN (
    SELECT municipality_id, arg_max(municipality, stage) AS municipality, min(stage) AS municipality_since
    FROM municipalities_by_stage WHERE stage <= 2 GROUP BY ALL
) USING (municipality_id)
JOIN (
    SELECT crop_code, arg_max(crop, stage) AS crop, min(stage) AS crop_since
    FROM crops_by_stage WHERE stage <= 2 GROUP BY ALL
) USING (crop_code)
WHERE stage BETWEEN greatest(municipality_since, crop_since) AND 2
QUALIFY stage = max(stage) OVER (PARTITION BY municipality_id, crop_year, crop_code)
