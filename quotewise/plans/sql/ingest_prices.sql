SELECT load_id, ticker, trade_date, open_price, high_price, low_price, close_price, volume, ingested_at FROM price_batch
