SELECT sector,
  (CASE WHEN sum(u) >= 0 THEN (2 * sum(u) + count(*)) // (2 * count(*))
        ELSE -((-2 * sum(u) + count(*)) // (2 * count(*))) END) / 10000.0 AS avg_daily_return_pct,
  CAST(count(*) AS BIGINT) AS days
FROM (SELECT sector, CAST(round(daily_return_pct * 10000) AS HUGEINT) AS u FROM fact_daily_prices
      WHERE daily_return_pct IS NOT NULL)
GROUP BY sector
