WITH targets (table_name, row_count) AS (
  SELECT 'dim_tenants', count(*) FROM current_tenants
  UNION ALL SELECT 'dim_apartments', count(*) FROM current_apartments
  UNION ALL SELECT 'dim_buildings', count(*) FROM current_buildings
  UNION ALL SELECT 'dim_apartmenttypes', count(*) FROM current_apartment_types
  UNION ALL SELECT 'dim_identificationtypes', count(*) FROM current_identification_types
  UNION ALL SELECT 'fact_exits', count(*) FROM current_exits
  UNION ALL SELECT 'fact_invoices', count(*) FROM current_invoices
  UNION ALL SELECT 'fact_receipts', count(*) FROM current_receipts
  UNION ALL SELECT 'fact_utilitybills', count(*) FROM current_utility_bills
  UNION ALL SELECT 'fact_invoiceitems', count(*) FROM current_invoice_items
)
SELECT
  table_name,
  CASE WHEN table_name LIKE 'dim%' THEN 1 ELSE 2 END AS completed_in,
  0::BIGINT AS rows_visible_after_stop,
  row_count
FROM targets
