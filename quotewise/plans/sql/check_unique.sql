-- Repeated non-null values in the three columns declared unique.
, report AS (
SELECT 0 AS ord, 'stg_components' AS table_name, 'ticker' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT ticker FROM stg_components WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 1 AS ord, 'dim_companies' AS table_name, 'company_key' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT company_key FROM dim_companies WHERE company_key IS NOT NULL GROUP BY company_key HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 2 AS ord, 'dim_companies' AS table_name, 'ticker' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT ticker FROM dim_companies WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)) AS BIGINT) AS violations
)
SELECT table_name, column_name, check_name, violations, violations = 0 AS passed FROM report ORDER BY ord
