SELECT strftime(s.trade_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS bars,
  CAST(count(*) FILTER (WHERE r.rate_date IS NULL) AS BIGINT) AS bars_without_rate,
  CAST(count(DISTINCT s.trade_date) FILTER (WHERE r.rate_date IS NULL) AS BIGINT) AS dates_without_rate
FROM stg_stock_prices s LEFT JOIN fx_daily_rate r ON r.rate_date = s.trade_date GROUP BY 1
