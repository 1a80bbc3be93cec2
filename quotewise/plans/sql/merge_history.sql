, steps AS (
  SELECT p.*, lag(p.load_id) OVER w AS prev_load,
    lag(open_price) OVER w AS po, lag(high_price) OVER w AS ph, lag(low_price) OVER w AS pl,
    lag(close_price) OVER w AS pc, lag(volume) OVER w AS pv
  FROM (SELECT b.*, s.load_start FROM price_batch b
        JOIN (SELECT load_id, min(ingested_at) AS load_start FROM price_batch GROUP BY load_id) s USING (load_id)) p
  WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY load_start, load_id))
SELECT load_id,
  CAST(count(*) FILTER (WHERE prev_load IS NULL) AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE prev_load IS NOT NULL AND NOT (open_price IS NOT DISTINCT FROM po
       AND high_price IS NOT DISTINCT FROM ph AND low_price IS NOT DISTINCT FROM pl
       AND close_price IS NOT DISTINCT FROM pc AND volume IS NOT DISTINCT FROM pv)) AS BIGINT) AS replaced,
  CAST(count(*) FILTER (WHERE prev_load IS NOT NULL AND open_price IS NOT DISTINCT FROM po
       AND high_price IS NOT DISTINCT FROM ph AND low_price IS NOT DISTINCT FROM pl
       AND close_price IS NOT DISTINCT FROM pc AND volume IS NOT DISTINCT FROM pv) AS BIGINT) AS unchanged
FROM steps GROUP BY load_id
