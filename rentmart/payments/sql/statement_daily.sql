SELECT
  transactiondate::DATE AS day,
  nullif(lower(trim(transactiontype, ' ')), '') AS kind,
  count(*) AS line_count,
  coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total,
  count(DISTINCT tenantid) AS tenant_count
FROM current_mpesa_statements
GROUP BY ALL
