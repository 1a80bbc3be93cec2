SELECT * FROM fact_daily_prices
WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND sector IN ('Financials', 'Energy')
