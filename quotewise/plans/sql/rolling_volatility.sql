SELECT ticker, trade_date, daily_return_pct,
  CAST(count(daily_return_pct) OVER w AS BIGINT) AS window_returns,
  round(stddev_samp(daily_return_pct) OVER w * 10000) / 10000 + 0.0 AS rolling_volatility_pct
FROM stg_stock_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
