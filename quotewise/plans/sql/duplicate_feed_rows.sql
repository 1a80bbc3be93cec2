SELECT ticker, trade_date, load_id, CAST(count(*) AS BIGINT) AS copies
FROM bar_feed GROUP BY ALL HAVING count(*) > 1
