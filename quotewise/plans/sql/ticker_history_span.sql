SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
  CAST(count(*) AS BIGINT) AS bars, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM (SELECT ticker, trade_date, trade_date - lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS gap
      FROM stg_stock_prices)
GROUP BY ticker
