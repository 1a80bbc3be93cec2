SELECT ticker, strftime(trade_date, '%Y-%m') AS year_month,
  (CASE WHEN sum(u) >= 0 THEN (2 * sum(u) + count(*)) // (2 * count(*))
        ELSE -((-2 * sum(u) + count(*)) // (2 * count(*))) END) / 10000.0 AS avg_return_pct,
  CAST(count(*) AS BIGINT) AS trading_days, CAST(sum(volume) AS BIGINT) AS total_volume
FROM (SELECT *, CAST(round(daily_return_pct * 10000) AS HUGEINT) AS u FROM stg_stock_prices
      WHERE daily_return_pct IS NOT NULL)
GROUP BY 1, 2
