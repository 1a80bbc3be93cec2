-- Rows of each trade-month partition of the stored fact.
SELECT strftime(trade_date, '%Y-%m') AS trade_month, CAST(count(*) AS BIGINT) AS row_count
FROM fact_daily_prices GROUP BY 1
