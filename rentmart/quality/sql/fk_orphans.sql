WITH pointers (child_table, child_column, parent, id) AS (
  SELECT 'apartments', 'buildingid', 'buildings', buildingid FROM current_apartments
  UNION ALL
  SELECT 'apartments', 'apartmenttypeid', 'apartment_types', apartmenttypeid FROM current_apartments
  UNION ALL
  SELECT 'tenants', 'identificationtypeid', 'identification_types', identificationtypeid
  FROM current_tenants
  UNION ALL
  SELECT 'tenants', 'apartmentid', 'apartments', apartmentid FROM current_tenants
  UNION ALL
  SELECT 'invoices', 'apartmentid', 'apartments', apartmentid FROM current_invoices
  UNION ALL
  SELECT 'invoice_items', 'invoiceid', 'invoices', invoiceid FROM current_invoice_items
  UNION ALL
  SELECT 'receipts', 'invoiceid', 'invoices', invoiceid FROM current_receipts
  UNION ALL
  SELECT 'invoices', 'tenancyid', 'tenants', tenancyid FROM current_invoices
  UNION ALL
  SELECT 'receipts', 'tenancyid', 'tenants', tenancyid FROM current_receipts
  UNION ALL
  SELECT 'exits', 'tenancyid', 'tenants', tenancyid FROM current_exits
  UNION ALL
  SELECT 'utility_bills', 'tenantid', 'tenants', tenantid FROM current_utility_bills
  UNION ALL
  SELECT 'tenancy_documents', 'tenantid', 'tenants', tenantid FROM current_tenancy_documents
  UNION ALL
  SELECT 'mpesa_statements', 'tenantid', 'tenants', tenantid FROM current_mpesa_statements
),
parents (parent, id, snapshot_ts) AS (
  SELECT 'buildings', id, snapshot_ts FROM buildings
  UNION ALL SELECT 'apartment_types', id, snapshot_ts FROM apartment_types
  UNION ALL SELECT 'identification_types', id, snapshot_ts FROM identification_types
  UNION ALL SELECT 'apartments', id, snapshot_ts FROM apartments
  UNION ALL SELECT 'invoices', id, snapshot_ts FROM invoices
  UNION ALL SELECT 'tenants', id, snapshot_ts FROM tenants
),
present AS (
  FROM parents QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY parent)
)
SELECT
  child_table,
  child_column,
  id AS missing_id,
  count(*) AS row_count,
  EXISTS (FROM parents p WHERE p.parent = c.parent AND p.id = c.id) AS seen_before
FROM pointers c
ANTI JOIN present USING (parent, id)
WHERE id IS NOT NULL
GROUP BY child_table, child_column, parent, id
