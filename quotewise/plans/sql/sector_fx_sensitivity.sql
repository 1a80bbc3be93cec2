SELECT sector, CAST(count(*) AS BIGINT) AS months,
  CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM (SELECT sector, avg_sector_return_pct AS y, usd_myr_change_pct AS x FROM fx_impact_analysis
      WHERE avg_sector_return_pct IS NOT NULL AND usd_myr_change_pct IS NOT NULL)
GROUP BY sector
