WITH versions (table_name, id, snapshot_ts, cells) AS (
  SELECT
    'apartment_types', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM apartment_types
  UNION
  SELECT
    'identification_types', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM identification_types
  UNION
  SELECT 'buildings', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM buildings
  UNION
  SELECT 'apartments', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM apartments
  UNION
  SELECT 'tenants', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM tenants
  UNION
  SELECT 'invoices', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM invoices
  UNION
  SELECT 'invoice_items', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM invoice_items
  UNION
  SELECT 'receipts', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM receipts
  UNION
  SELECT 'utility_bills', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM utility_bills
  UNION
  SELECT 'exits', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM exits
  UNION
  SELECT
    'tenancy_documents', id, snapshot_ts, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))
  FROM tenancy_documents
),
extracts AS (
  SELECT
    *, lead(snapshot_ts) OVER (PARTITION BY table_name ORDER BY snapshot_ts) AS next_ts
  FROM (SELECT DISTINCT table_name, snapshot_ts FROM versions)
),
carried AS (
  SELECT table_name, id, next_ts AS snapshot_ts, cells
  FROM versions JOIN extracts USING (table_name, snapshot_ts)
  WHERE next_ts IS NOT NULL
)
SELECT
  table_name,
  snapshot_ts,
  count(n.cells) AS row_count,
  count(*) FILTER (o.cells IS NULL) AS added,
  count(*) FILTER (n.cells IS NULL) AS removed,
  count(*) FILTER (n.cells::VARCHAR != o.cells::VARCHAR) AS changed,
  added + removed + changed = 0 AS is_identical
FROM versions n
FULL JOIN carried o USING (table_name, id, snapshot_ts)
GROUP BY table_name, snapshot_ts
