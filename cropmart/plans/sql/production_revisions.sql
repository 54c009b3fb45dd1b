-- uses: harvests_by_stage
SELECT * REPLACE (old_value::DOUBLE AS old_value, new_value::DOUBLE AS new_value),
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END
           AS change_kind
FROM (
    SELECT municipality_id, crop_year, crop_code, unnest(['area_ha', 'quantity_t', 'yield_kg_ha']) AS measure,
           unnest([given.area_ha, given.quantity_t, given.yield_kg_ha]) AS old_value,
           unnest([fresh.area_ha, fresh.quantity_t, fresh.yield_kg_ha]) AS new_value
    FROM harvests_by_stage AS given JOIN harvests_by_stage AS fresh USING (municipality_id, crop_year, crop_code)
    WHERE given.stage = 1 AND fresh.stage = 4
)
WHERE old_value IS DISTINCT FROM new_value
