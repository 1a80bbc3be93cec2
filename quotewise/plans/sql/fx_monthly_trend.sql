SELECT strftime(rate_date, '%Y-%m') AS year_month,
  ((2 * sum(CAST(round(usd_myr_rate * 1000000) AS HUGEINT)) + 100 * count(*)) // (200 * count(*))) / 10000.0
    AS avg_usd_myr,
  CAST(count(*) AS BIGINT) AS days
FROM fx_daily_rate GROUP BY 1
