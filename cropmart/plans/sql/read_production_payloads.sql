-- uses: fetched_production
SELECT * REPLACE (measure_value::DOUBLE AS measure_value) FROM fetched_production
