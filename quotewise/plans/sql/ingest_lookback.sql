SELECT * FROM raw_prices
WHERE trade_date >= DATE '2026-07-01' - INTERVAL 730 DAY AND trade_date < DATE '2026-07-01'
  AND ticker IN (SELECT ticker FROM listed_companies)
