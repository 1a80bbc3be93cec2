, market AS (
  SELECT trade_date,
    CASE WHEN count(u) = 0 THEN NULL WHEN sum(u) >= 0 THEN ((2 * sum(u) + count(u)) // (2 * count(u))) / 10000.0
         ELSE -((-2 * sum(u) + count(u)) // (2 * count(u))) / 10000.0 END AS avg_return_pct
  FROM (SELECT *, CAST(round(daily_return_pct * 10000) AS HUGEINT) AS u FROM fact_daily_prices) GROUP BY trade_date)
SELECT ticker, round(stddev_samp(daily_return_pct) * 10000) / 10000 + 0.0 AS return_stddev,
  CAST(count(*) AS BIGINT) AS days
FROM fact_daily_prices
WHERE daily_return_pct IS NOT NULL AND trade_date IN (SELECT trade_date FROM market WHERE abs(avg_return_pct) >= 1)
GROUP BY ticker HAVING count(*) >= 2
ORDER BY return_stddev DESC, ticker ASC LIMIT 10
