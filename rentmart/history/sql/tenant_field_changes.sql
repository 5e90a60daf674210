WITH cells AS (
  FROM (
    SELECT DISTINCT id, snapshot_ts, COLUMNS(* EXCLUDE (id, snapshot_ts))::VARCHAR FROM tenants
  ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id, snapshot_ts))))
)
SELECT
  id AS tenant_id,
  snapshot_ts AS changed_at,
  name AS column_name,
  lag(value) OVER versions AS old_value,
  value AS new_value
FROM cells
WINDOW versions AS (PARTITION BY id, name ORDER BY snapshot_ts)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
