SELECT * FROM raw_rates
