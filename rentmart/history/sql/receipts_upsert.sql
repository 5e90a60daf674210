WITH versions AS (
  SELECT DISTINCT
    id,
    snapshot_ts,
    dense_rank() OVER (ORDER BY snapshot_ts) AS extract_no,
    to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_ts))))::VARCHAR AS cells
  FROM receipts
),
dates AS (
  SELECT
    v.id,
    min(v.snapshot_ts) AS first_seen,
    max(v.snapshot_ts) AS last_seen,
    max(v.snapshot_ts) FILTER (v.cells IS DISTINCT FROM p.cells) AS last_written
  FROM versions v
  LEFT JOIN versions p ON p.id = v.id AND p.extract_no = v.extract_no - 1
  GROUP BY v.id
)
SELECT
  r.id, tenancyid AS tenancy_id, receiptamount AS receipt_amount, status, first_seen, last_written,
  last_seen < (SELECT max(snapshot_ts) FROM receipts) AS is_deleted
FROM dates d
JOIN typed_receipts r ON r.id = d.id AND r.snapshot_ts = d.last_seen
