SELECT ticker, company_name, sector,
  (CASE WHEN sum(cu) >= 0 THEN (2 * sum(cu) + count(cu)) // (2 * count(cu))
        ELSE -((-2 * sum(cu) + count(cu)) // (2 * count(cu))) END) / 10000.0 AS avg_close_price,
  CASE WHEN count(ru) = 0 THEN NULL WHEN sum(ru) >= 0 THEN ((2 * sum(ru) + count(ru)) // (2 * count(ru))) / 10000.0
       ELSE -((-2 * sum(ru) + count(ru)) // (2 * count(ru))) / 10000.0 END AS avg_return_pct,
  CAST(sum(volume) AS BIGINT) AS total_volume, CAST(count(*) AS BIGINT) AS days
FROM (SELECT *, CAST(round(close_price * 10000) AS HUGEINT) AS cu,
             CAST(round(daily_return_pct * 10000) AS HUGEINT) AS ru FROM fact_daily_prices)
GROUP BY ticker, company_name, sector
