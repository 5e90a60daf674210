WITH records (table_name, snapshot_ts, record) AS (
  SELECT 'apartment_types', snapshot_ts, to_json(t) FROM apartment_types t
  UNION ALL
  SELECT 'identification_types', snapshot_ts, to_json(t) FROM identification_types t
  UNION ALL
  SELECT 'buildings', snapshot_ts, to_json(t) FROM buildings t
  UNION ALL
  SELECT 'apartments', snapshot_ts, to_json(t) FROM apartments t
  UNION ALL
  SELECT 'tenants', snapshot_ts, to_json(t) FROM tenants t
  UNION ALL
  SELECT 'invoices', snapshot_ts, to_json(t) FROM invoices t
  UNION ALL
  SELECT 'invoice_items', snapshot_ts, to_json(t) FROM invoice_items t
  UNION ALL
  SELECT 'receipts', snapshot_ts, to_json(t) FROM receipts t
  UNION ALL
  SELECT 'utility_bills', snapshot_ts, to_json(t) FROM utility_bills t
  UNION ALL
  SELECT 'exits', snapshot_ts, to_json(t) FROM exits t
  UNION ALL
  SELECT 'tenancy_documents', snapshot_ts, to_json(t) FROM tenancy_documents t
),
cells AS (
  SELECT
    table_name,
    snapshot_ts,
    column_name,
    record ->> column_name AS value,
    json_type(record -> column_name) = 'VARCHAR' AS is_text
  FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
  WHERE column_name != 'snapshot_ts'
)
SELECT
  table_name,
  snapshot_ts,
  column_name,
  count(*) AS row_count,
  count(*) FILTER (value IS NULL) AS null_count,
  count(*) FILTER (trim(value, ' ') = '') AS blank_count,
  count(DISTINCT value) AS distinct_count,
  (max(length(value)) FILTER (is_text))::INTEGER AS max_length
FROM cells
GROUP BY table_name, snapshot_ts, column_name
