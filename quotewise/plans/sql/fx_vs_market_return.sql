SELECT trade_date, max(usd_myr_rate) AS usd_myr_rate,
  CASE WHEN count(u) = 0 THEN NULL WHEN sum(u) >= 0 THEN ((2 * sum(u) + count(u)) // (2 * count(u))) / 10000.0
       ELSE -((-2 * sum(u) + count(u)) // (2 * count(u))) / 10000.0 END AS avg_return_pct,
  CAST(count(DISTINCT ticker) AS BIGINT) AS stocks
FROM (SELECT *, CAST(round(daily_return_pct * 10000) AS HUGEINT) AS u FROM fact_daily_prices)
GROUP BY trade_date
