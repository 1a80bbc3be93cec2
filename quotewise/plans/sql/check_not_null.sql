-- Missing values in the 47 columns declared not null.
, report AS (
SELECT 0 AS ord, 'raw_stock_prices' AS table_name, 'ticker' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ticker IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 1 AS ord, 'raw_stock_prices' AS table_name, 'trade_date' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE trade_date IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 2 AS ord, 'raw_stock_prices' AS table_name, 'open_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE open_price IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 3 AS ord, 'raw_stock_prices' AS table_name, 'high_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE high_price IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 4 AS ord, 'raw_stock_prices' AS table_name, 'low_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE low_price IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 5 AS ord, 'raw_stock_prices' AS table_name, 'close_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE close_price IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 6 AS ord, 'raw_stock_prices' AS table_name, 'volume' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE volume IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 7 AS ord, 'raw_stock_prices' AS table_name, 'ingested_at' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ingested_at IS NULL) FROM raw_prices) AS BIGINT) AS violations
UNION ALL
SELECT 8 AS ord, 'raw_exchange_rates' AS table_name, 'rate_date' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE rate_date IS NULL) FROM raw_rates) AS BIGINT) AS violations
UNION ALL
SELECT 9 AS ord, 'raw_exchange_rates' AS table_name, 'base_currency' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE base_currency IS NULL) FROM raw_rates) AS BIGINT) AS violations
UNION ALL
SELECT 10 AS ord, 'raw_exchange_rates' AS table_name, 'target_currency' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE target_currency IS NULL) FROM raw_rates) AS BIGINT) AS violations
UNION ALL
SELECT 11 AS ord, 'raw_exchange_rates' AS table_name, 'rate' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE rate IS NULL) FROM raw_rates) AS BIGINT) AS violations
UNION ALL
SELECT 12 AS ord, 'raw_exchange_rates' AS table_name, 'ingested_at' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ingested_at IS NULL) FROM raw_rates) AS BIGINT) AS violations
UNION ALL
SELECT 13 AS ord, 'stg_stock_prices' AS table_name, 'ticker' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ticker IS NULL) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 14 AS ord, 'stg_stock_prices' AS table_name, 'trade_date' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE trade_date IS NULL) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 15 AS ord, 'stg_stock_prices' AS table_name, 'open_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE open_price IS NULL) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 16 AS ord, 'stg_stock_prices' AS table_name, 'high_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE high_price IS NULL) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 17 AS ord, 'stg_stock_prices' AS table_name, 'low_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE low_price IS NULL) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 18 AS ord, 'stg_stock_prices' AS table_name, 'close_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE close_price IS NULL) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 19 AS ord, 'stg_stock_prices' AS table_name, 'volume' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE volume IS NULL) FROM stg_stock_prices) AS BIGINT) AS violations
UNION ALL
SELECT 20 AS ord, 'stg_exchange_rates' AS table_name, 'rate_date' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE rate_date IS NULL) FROM stg_exchange_rates) AS BIGINT) AS violations
UNION ALL
SELECT 21 AS ord, 'stg_exchange_rates' AS table_name, 'base_currency' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE base_currency IS NULL) FROM stg_exchange_rates) AS BIGINT) AS violations
UNION ALL
SELECT 22 AS ord, 'stg_exchange_rates' AS table_name, 'target_currency' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE target_currency IS NULL) FROM stg_exchange_rates) AS BIGINT) AS violations
UNION ALL
SELECT 23 AS ord, 'stg_exchange_rates' AS table_name, 'rate' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE rate IS NULL) FROM stg_exchange_rates) AS BIGINT) AS violations
UNION ALL
SELECT 24 AS ord, 'stg_components' AS table_name, 'ticker' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ticker IS NULL) FROM stg_components) AS BIGINT) AS violations
UNION ALL
SELECT 25 AS ord, 'stg_components' AS table_name, 'company_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE company_name IS NULL) FROM stg_components) AS BIGINT) AS violations
UNION ALL
SELECT 26 AS ord, 'stg_components' AS table_name, 'sector' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM stg_components) AS BIGINT) AS violations
UNION ALL
SELECT 27 AS ord, 'stg_components' AS table_name, 'subsector' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE subsector IS NULL) FROM stg_components) AS BIGINT) AS violations
UNION ALL
SELECT 28 AS ord, 'dim_companies' AS table_name, 'company_key' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE company_key IS NULL) FROM dim_companies) AS BIGINT) AS violations
UNION ALL
SELECT 29 AS ord, 'dim_companies' AS table_name, 'ticker' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ticker IS NULL) FROM dim_companies) AS BIGINT) AS violations
UNION ALL
SELECT 30 AS ord, 'dim_companies' AS table_name, 'company_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE company_name IS NULL) FROM dim_companies) AS BIGINT) AS violations
UNION ALL
SELECT 31 AS ord, 'dim_companies' AS table_name, 'sector' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM dim_companies) AS BIGINT) AS violations
UNION ALL
SELECT 32 AS ord, 'fact_daily_prices' AS table_name, 'ticker' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ticker IS NULL) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 33 AS ord, 'fact_daily_prices' AS table_name, 'trade_date' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE trade_date IS NULL) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 34 AS ord, 'fact_daily_prices' AS table_name, 'company_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE company_name IS NULL) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 35 AS ord, 'fact_daily_prices' AS table_name, 'sector' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 36 AS ord, 'fact_daily_prices' AS table_name, 'close_price' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE close_price IS NULL) FROM fact_daily_prices) AS BIGINT) AS violations
UNION ALL
SELECT 37 AS ord, 'sector_performance_monthly' AS table_name, 'year_month' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE year_month IS NULL) FROM sector_performance_monthly) AS BIGINT) AS violations
UNION ALL
SELECT 38 AS ord, 'sector_performance_monthly' AS table_name, 'sector' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM sector_performance_monthly) AS BIGINT) AS violations
UNION ALL
SELECT 39 AS ord, 'fx_impact_analysis' AS table_name, 'year_month' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE year_month IS NULL) FROM fx_impact_analysis) AS BIGINT) AS violations
UNION ALL
SELECT 40 AS ord, 'fx_impact_analysis' AS table_name, 'sector' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM fx_impact_analysis) AS BIGINT) AS violations
UNION ALL
SELECT 41 AS ord, 'volatility_signals' AS table_name, 'ticker' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE ticker IS NULL) FROM volatility_signals) AS BIGINT) AS violations
UNION ALL
SELECT 42 AS ord, 'volatility_signals' AS table_name, 'trade_date' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE trade_date IS NULL) FROM volatility_signals) AS BIGINT) AS violations
UNION ALL
SELECT 43 AS ord, 'volatility_signals' AS table_name, 'company_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE company_name IS NULL) FROM volatility_signals) AS BIGINT) AS violations
UNION ALL
SELECT 44 AS ord, 'volatility_signals' AS table_name, 'sector' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM volatility_signals) AS BIGINT) AS violations
UNION ALL
SELECT 45 AS ord, 'volatility_signals' AS table_name, 'daily_return_pct' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE daily_return_pct IS NULL) FROM volatility_signals) AS BIGINT) AS violations
UNION ALL
SELECT 46 AS ord, 'volatility_signals' AS table_name, 'signal_type' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FILTER (WHERE signal_type IS NULL) FROM volatility_signals) AS BIGINT) AS violations
)
SELECT table_name, column_name, check_name, violations, violations = 0 AS passed FROM report ORDER BY ord
