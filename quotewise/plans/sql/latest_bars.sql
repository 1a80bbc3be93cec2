SELECT ticker, trade_date, close_price, daily_return_pct, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS rn FROM stg_stock_prices) WHERE rn = 1
