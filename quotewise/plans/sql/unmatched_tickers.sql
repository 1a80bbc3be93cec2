SELECT ticker, 'no_company' AS issue, CAST(count(*) AS BIGINT) AS bars FROM stg_stock_prices
WHERE ticker NOT IN (SELECT ticker FROM listed_companies WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL
SELECT DISTINCT ticker, 'no_bars' AS issue, CAST(0 AS BIGINT) AS bars FROM listed_companies
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM stg_stock_prices)
