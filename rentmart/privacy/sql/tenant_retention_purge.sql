WITH stored (table_name, snapshot_ts, tenancy, identifier) AS (
  SELECT 'tenants', snapshot_ts, id, identificationnumber FROM tenants
  UNION ALL SELECT 'invoices', snapshot_ts, tenancyid, idnumber FROM invoices
  UNION ALL SELECT 'receipts', snapshot_ts, tenancyid, idnumber FROM receipts
  UNION ALL SELECT 'utility_bills', snapshot_ts, tenantid, idnumber FROM utility_bills
  UNION ALL SELECT 'tenancy_documents', snapshot_ts, tenantid, documentdata FROM tenancy_documents
),
expired AS (
  SELECT id FROM tenancy_periods WHERE tenancyto + 365 < (SELECT day FROM tenants_report)
)
SELECT
  table_name,
  snapshot_ts,
  count(*) AS rows_before,
  count(id) AS rows_hit,
  count(*) FILTER (id IS NULL OR table_name != 'tenancy_documents') AS rows_after,
  count(identifier) FILTER (id IS NULL) AS rows_identified
FROM stored
LEFT JOIN expired ON id = tenancy
GROUP BY table_name, snapshot_ts
