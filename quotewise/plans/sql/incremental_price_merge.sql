SELECT * FROM raw_prices
