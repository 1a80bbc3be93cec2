SELECT trade_date, sector,
  (CASE WHEN sum(u) >= 0 THEN (2 * sum(u) + count(*)) // (2 * count(*))
        ELSE -((-2 * sum(u) + count(*)) // (2 * count(*))) END) / 10000.0 AS avg_close_price,
  CAST(count(*) AS BIGINT) AS bars
FROM (SELECT trade_date, sector, CAST(round(close_price * 10000) AS HUGEINT) AS u FROM fact_daily_prices)
GROUP BY trade_date, sector
