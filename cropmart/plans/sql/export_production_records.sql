-- uses: named_production
SELECT * REPLACE (area_ha::DOUBLE AS area_ha, quantity_t::DOUBLE AS quantity_t, yield_kg_ha::DOUBLE AS yield_kg_ha),
       9 AS field_count
FROM named_production
