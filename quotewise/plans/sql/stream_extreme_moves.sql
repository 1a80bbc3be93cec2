-- Staged bars with an absolute daily return of at least 5 percent.
SELECT ticker, trade_date, close_price, daily_return_pct FROM stg_stock_prices WHERE abs(daily_return_pct) >= 5
