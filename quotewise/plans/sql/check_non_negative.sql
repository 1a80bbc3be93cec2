-- Negative values in the five columns declared non-negative.
, report AS (
SELECT 0 AS ord, 'raw_stock_prices' AS table_name, 'volume' AS column_name, 'non_negative' AS check_name, CAST((SELECT count(*) FILTER (WHERE volume < 0) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 1 AS ord, 'stg_stock_prices' AS table_name, 'volume' AS column_name, 'non_negative' AS check_name, CAST((SELECT count(*) FILTER (WHERE volume < 0) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 2 AS ord, 'stg_stock_prices' AS table_name, 'price_range' AS column_name, 'non_negative' AS check_name, CAST((SELECT count(*) FILTER (WHERE price_range < 0) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 3 AS ord, 'fact_daily_prices' AS table_name, 'volume' AS column_name, 'non_negative' AS check_name, CAST((SELECT count(*) FILTER (WHERE volume < 0) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 4 AS ord, 'fact_daily_prices' AS table_name, 'price_range' AS column_name, 'non_negative' AS check_name, CAST((SELECT count(*) FILTER (WHERE price_range < 0) FROM fact_daily_prices) AS BIGINT) AS violations
)
SELECT table_name, column_name, check_name, violations, violations = 0 AS passed FROM report ORDER BY ord
