, moves AS (
  SELECT rate_date, (usd_myr_rate - lag(usd_myr_rate) OVER (ORDER BY rate_date))
         / lag(usd_myr_rate) OVER (ORDER BY rate_date) * 100 AS move_pct
  FROM fx_daily_rate),
shocks AS (SELECT * FROM moves WHERE abs(move_pct) >= 1),
pairs AS (
  SELECT s.*, sh.rate_date AS shock_date, sh.move_pct,
    row_number() OVER (PARTITION BY s.rid ORDER BY abs(sh.move_pct) DESC, sh.rate_date DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM volatility_signals
        WHERE signal_type = 'EXTREME_LOSS' AND sector IN ('Financials', 'Energy')) s
  JOIN shocks sh ON sh.rate_date BETWEEN s.trade_date - 3 AND s.trade_date - 1)
SELECT ticker, trade_date, sector, daily_return_pct, shock_date,
  round(move_pct * 10000) / 10000 + 0.0 AS prior_move_pct
FROM pairs WHERE rn = 1
