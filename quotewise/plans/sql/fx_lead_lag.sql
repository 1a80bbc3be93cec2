, moves AS (
  SELECT rate_date, (usd_myr_rate - lag(usd_myr_rate) OVER (ORDER BY rate_date))
         / lag(usd_myr_rate) OVER (ORDER BY rate_date) * 100 AS move_pct
  FROM fx_daily_rate),
valid_moves AS (SELECT *, row_number() OVER (ORDER BY rate_date) AS i FROM moves WHERE move_pct IS NOT NULL),
lagged AS (
  SELECT a.rate_date AS trade_date, CAST(a.i - b.i AS INTEGER) AS lag_days, b.move_pct
  FROM valid_moves a JOIN valid_moves b ON b.i BETWEEN a.i - 5 AND a.i),
sector_days AS (
  SELECT sector, trade_date, avg(daily_return_pct) AS r
  FROM fact_daily_prices WHERE daily_return_pct IS NOT NULL GROUP BY sector, trade_date)
SELECT s.sector, l.lag_days, CAST(count(*) AS BIGINT) AS days,
  CASE WHEN count(*) >= 2 AND regr_sxx(s.r, l.move_pct) > 0 AND regr_syy(s.r, l.move_pct) > 0
       THEN regr_sxy(s.r, l.move_pct) / sqrt(regr_sxx(s.r, l.move_pct) * regr_syy(s.r, l.move_pct)) END AS correlation
FROM sector_days s JOIN lagged l ON l.trade_date = s.trade_date
GROUP BY s.sector, l.lag_days
