, audit AS (
  SELECT l.request_id, l.load_id, l.requested_at,
    CASE WHEN l.error_text IS NOT NULL THEN 'ERROR'
         WHEN NOT EXISTS (SELECT 1 FROM bar_feed b WHERE b.load_id = l.load_id AND b.ticker = l.ticker) THEN 'WARNING'
         ELSE 'OK' END AS status,
    CASE WHEN l.error_text IS NOT NULL THEN 0 ELSE
      (SELECT count(*) FROM price_batch p WHERE p.load_id = l.load_id AND p.ticker = l.ticker) END AS row_count
  FROM fetch_log l)
SELECT load_id, min(requested_at) AS started_at, CAST(count(*) AS BIGINT) AS requested,
  CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE status = 'WARNING') AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok,
  CAST(sum(row_count) AS BIGINT) AS row_count
FROM audit GROUP BY load_id
