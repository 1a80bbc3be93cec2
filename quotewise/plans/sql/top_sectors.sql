SELECT sector,
  (CASE WHEN sum(u) >= 0 THEN (2 * sum(u) + count(*)) // (2 * count(*))
        ELSE -((-2 * sum(u) + count(*)) // (2 * count(*))) END) / 10000.0 AS mean_monthly_return_pct,
  CAST(count(*) AS BIGINT) AS months
FROM (SELECT sector, CAST(round(avg_monthly_return_pct * 10000) AS HUGEINT) AS u FROM sector_performance_monthly
      WHERE sector IS NOT NULL AND avg_monthly_return_pct IS NOT NULL)
GROUP BY sector ORDER BY mean_monthly_return_pct DESC, sector ASC LIMIT 5
