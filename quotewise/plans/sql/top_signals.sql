SELECT * FROM volatility_signals
ORDER BY abs(daily_return_pct) DESC, ticker ASC NULLS FIRST, trade_date ASC NULLS FIRST, company_name ASC NULLS FIRST
LIMIT 10
