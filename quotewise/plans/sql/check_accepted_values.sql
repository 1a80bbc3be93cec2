-- Values outside the declared lists.
, report AS (
SELECT 0 AS ord, 'stg_components' AS table_name, 'sector' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(*) FILTER (WHERE sector NOT IN ('Financials', 'Energy', 'Communications', 'Utilities', 'Consumer Staples', 'Consumer Discretionary', 'Healthcare', 'Real Estate', 'Industrials')) FROM stg_components) AS BIGINT) AS violations
UNION ALL
SELECT 1 AS ord, 'stg_components' AS table_name, 'market_cap_category' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(*) FILTER (WHERE market_cap_category NOT IN ('Large Cap', 'Mid Cap', 'Small Cap')) FROM stg_components) AS BIGINT) AS violations
UNION ALL
SELECT 2 AS ord, 'stg_components' AS table_name, 'is_shariah_compliant' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(*) FILTER (WHERE is_shariah_compliant NOT IN ('Yes', 'No')) FROM stg_components) AS BIGINT) AS violations
UNION ALL
SELECT 3 AS ord, 'volatility_signals' AS table_name, 'signal_type' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(*) FILTER (WHERE signal_type NOT IN ('EXTREME_GAIN', 'EXTREME_LOSS', 'HIGH_VOLUME_SPIKE', 'PRICE_RANGE_ANOMALY')) FROM volatility_signals) AS BIGINT) AS violations
UNION ALL
SELECT 4 AS ord, 'volatility_signals' AS table_name, 'signal_severity' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(*) FILTER (WHERE signal_severity NOT IN ('LOW', 'MEDIUM', 'HIGH')) FROM volatility_signals) AS BIGINT) AS violations
)
SELECT table_name, column_name, check_name, violations, violations = 0 AS passed FROM report ORDER BY ord
