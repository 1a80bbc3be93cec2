SELECT * FROM stg_stock_prices
