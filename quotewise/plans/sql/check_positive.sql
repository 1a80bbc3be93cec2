-- Zero or negative values in the 17 columns declared positive.
, report AS (
SELECT 0 AS ord, 'raw_stock_prices' AS table_name, 'open_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE open_price <= 0) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 1 AS ord, 'raw_stock_prices' AS table_name, 'high_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE high_price <= 0) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 2 AS ord, 'raw_stock_prices' AS table_name, 'low_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE low_price <= 0) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 3 AS ord, 'raw_stock_prices' AS table_name, 'close_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE close_price <= 0) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 4 AS ord, 'raw_exchange_rates' AS table_name, 'rate' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE rate <= 0) FROM raw_rates) AS BIGINT) AS violations
UNION ALL
SELECT 5 AS ord, 'stg_stock_prices' AS table_name, 'open_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE open_price <= 0) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 6 AS ord, 'stg_stock_prices' AS table_name, 'high_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE high_price <= 0) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 7 AS ord, 'stg_stock_prices' AS table_name, 'low_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE low_price <= 0) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 8 AS ord, 'stg_stock_prices' AS table_name, 'close_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE close_price <= 0) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 9 AS ord, 'stg_exchange_rates' AS table_name, 'rate' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE rate <= 0) FROM stg_exchange_rates) AS BIGINT) AS violations
UNION ALL
SELECT 10 AS ord, 'fact_daily_prices' AS table_name, 'open_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE open_price <= 0) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 11 AS ord, 'fact_daily_prices' AS table_name, 'high_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE high_price <= 0) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 12 AS ord, 'fact_daily_prices' AS table_name, 'low_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE low_price <= 0) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 13 AS ord, 'fact_daily_prices' AS table_name, 'close_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE close_price <= 0) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 14 AS ord, 'sector_performance_monthly' AS table_name, 'stock_count' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE stock_count <= 0) FROM sector_performance_monthly) AS BIGINT) AS violations
UNION ALL
SELECT 15 AS ord, 'fx_impact_analysis' AS table_name, 'avg_usd_myr' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE avg_usd_myr <= 0) FROM fx_impact_analysis) AS BIGINT) AS violations
UNION ALL
SELECT 16 AS ord, 'volatility_signals' AS table_name, 'close_price' AS column_name, 'positive' AS check_name, CAST((SELECT count(*) FILTER (WHERE close_price <= 0) FROM volatility_signals) AS BIGINT) AS violations
)
SELECT table_name, column_name, check_name, violations, violations = 0 AS passed FROM report ORDER BY ord
