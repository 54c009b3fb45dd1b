-- uses: reloaded_production
SELECT * REPLACE (measure_value::DOUBLE AS measure_value) FROM reloaded_production
