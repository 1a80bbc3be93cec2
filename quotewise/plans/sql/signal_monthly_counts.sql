SELECT strftime(trade_date, '%Y-%m') AS year_month, sector, signal_type, signal_severity,
  CAST(count(*) AS BIGINT) AS signals, CAST(count(DISTINCT ticker) AS BIGINT) AS stocks
FROM volatility_signals GROUP BY 1, 2, 3, 4
