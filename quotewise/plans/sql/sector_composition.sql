, s AS (SELECT sector, sum(CAST(round(close_price * 10000) AS HUGEINT)) AS u FROM fact_daily_prices GROUP BY sector),
t AS (SELECT sum(u) AS tot FROM s)
SELECT sector, u / 10000.0 AS total_close,
  ((2 * u * 1000000 + tot) // (2 * tot)) / 10000.0 AS share_pct
FROM s, t
