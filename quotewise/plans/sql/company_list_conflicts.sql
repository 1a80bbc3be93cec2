SELECT ticker, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT (ticker, company_name, sector, subsector, market_cap_category, is_shariah_compliant)) AS BIGINT)
    AS distinct_rows,
  CAST(count(DISTINCT sector) AS BIGINT) AS sectors
FROM listed_companies GROUP BY ticker HAVING count(*) > 1
