SELECT sector, myr_depreciation_flag, CAST(count(*) AS BIGINT) AS months,
  (CASE WHEN sum(u) >= 0 THEN (2 * sum(u) + count(*)) // (2 * count(*))
        ELSE -((-2 * sum(u) + count(*)) // (2 * count(*))) END) / 10000.0 AS avg_return_pct
FROM (SELECT *, CAST(round(avg_sector_return_pct * 10000) AS HUGEINT) AS u FROM fx_impact_analysis)
GROUP BY 1, 2
