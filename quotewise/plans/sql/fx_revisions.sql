SELECT rate_date, base_currency, target_currency,
  CAST(count(DISTINCT payload_id) AS BIGINT) AS payloads, CAST(count(DISTINCT rate) AS BIGINT) AS distinct_rates,
  arg_min(rate, (ingested_at, payload_id)) AS first_rate, arg_max(rate, (ingested_at, payload_id)) AS final_rate
FROM rate_batch GROUP BY 1, 2, 3 HAVING count(DISTINCT rate) >= 2
