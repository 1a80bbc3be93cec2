SELECT ticker, company_name,
  (CASE WHEN sum(u) >= 0 THEN (2 * sum(u) + count(*)) // (2 * count(*))
        ELSE -((-2 * sum(u) + count(*)) // (2 * count(*))) END) / 10000.0 AS avg_return_pct,
  CAST(count(*) AS BIGINT) AS days
FROM (SELECT ticker, company_name, CAST(round(daily_return_pct * 10000) AS HUGEINT) AS u FROM fact_daily_prices
      WHERE is_high_volatility)
GROUP BY ticker, company_name
ORDER BY avg_return_pct DESC, ticker ASC NULLS FIRST, company_name ASC NULLS FIRST
LIMIT 10
