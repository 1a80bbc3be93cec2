SELECT ticker, trade_date, CAST(count(DISTINCT load_id) AS BIGINT) AS loads,
  arg_min(close_price, (ingested_at, load_id)) AS first_close,
  arg_max(close_price, (ingested_at, load_id)) AS final_close,
  round((arg_max(close_price, (ingested_at, load_id)) - arg_min(close_price, (ingested_at, load_id)))
        / NULLIF(arg_min(close_price, (ingested_at, load_id)), 0) * 100 * 10000) / 10000 + 0.0 AS change_pct
FROM price_batch GROUP BY ticker, trade_date HAVING count(DISTINCT close_price) >= 2
