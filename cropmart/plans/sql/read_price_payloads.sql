-- uses: fetched_prices
SELECT * REPLACE (price::DOUBLE AS price) FROM fetched_prices
