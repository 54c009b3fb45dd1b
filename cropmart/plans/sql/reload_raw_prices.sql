-- uses: reloaded_prices
SELECT * REPLACE (price::DOUBLE AS price) FROM reloaded_prices
