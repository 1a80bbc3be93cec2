SELECT 'feed' AS stage, f.ticker, f.trade_date, f.load_id,
  CASE WHEN EXISTS (SELECT 1 FROM failed x WHERE x.load_id = f.load_id AND x.ticker = f.ticker) THEN 'failed_fetch'
       ELSE 'missing_close' END AS reason
FROM (SELECT DISTINCT load_id, ticker, trade_date, close_price FROM bar_feed) f
WHERE EXISTS (SELECT 1 FROM failed x WHERE x.load_id = f.load_id AND x.ticker = f.ticker)
   OR f.close_price IS NULL OR lower(CAST(f.close_price AS VARCHAR)) = 'nan'
UNION ALL
SELECT 'raw' AS stage, ticker, trade_date, CAST(NULL AS BIGINT) AS load_id,
  CASE WHEN close_price IS NULL OR close_price <= 0 THEN 'bad_close'
       WHEN open_price IS NULL OR open_price <= 0 THEN 'bad_open'
       WHEN high_price IS NULL OR low_price IS NULL OR high_price < low_price THEN 'high_below_low'
       ELSE 'missing_key' END AS reason
FROM raw_prices
WHERE NOT coalesce(close_price > 0 AND open_price > 0 AND high_price >= low_price
                   AND ticker IS NOT NULL AND trade_date IS NOT NULL, false)
