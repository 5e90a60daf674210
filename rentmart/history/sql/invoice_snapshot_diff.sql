WITH cells AS (
  FROM (
    SELECT DISTINCT
      id,
      dense_rank() OVER (ORDER BY snapshot_ts DESC) AS age,
      COLUMNS(* EXCLUDE (id, snapshot_ts))::VARCHAR
    FROM invoices
  ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id, age))))
),
compared AS (
  SELECT
    id,
    count(o.age) > 0 AS in_older,
    count(n.age) > 0 AS in_newer,
    string_agg(name, ',' ORDER BY name) FILTER (o.value IS DISTINCT FROM n.value) AS names
  FROM (FROM cells WHERE age = 2) o
  FULL JOIN (FROM cells WHERE age = 1) n USING (id, name)
  GROUP BY id
)
SELECT
  id,
  CASE
    WHEN NOT in_older THEN 'added'
    WHEN NOT in_newer THEN 'removed'
    WHEN names IS NULL THEN 'same'
    ELSE 'changed'
  END AS change,
  CASE WHEN in_older AND in_newer THEN names END AS changed_columns
FROM compared
