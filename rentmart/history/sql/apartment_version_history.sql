WITH extracts AS (
  SELECT
    snapshot_ts,
    row_number() OVER (ORDER BY snapshot_ts) AS extract_no,
    lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
  FROM (SELECT DISTINCT snapshot_ts FROM apartments)
),
islands AS (
  SELECT
    *,
    extract_no - row_number() OVER (
      PARTITION BY id, buildingid, apartmenttypeid, monthlyrent, deposit ORDER BY snapshot_ts
    ) AS island
  FROM typed_apartments JOIN extracts USING (snapshot_ts)
)
SELECT
  id AS apartment_id,
  (row_number() OVER (PARTITION BY id ORDER BY min(snapshot_ts)))::INTEGER AS version_no,
  buildingid AS building_id,
  apartmenttypeid AS apartment_type_id,
  monthlyrent AS monthly_rent,
  deposit,
  min(snapshot_ts) AS valid_from,
  last(next_ts ORDER BY snapshot_ts) AS valid_to,
  bool_or(next_ts IS NULL) AS is_current
FROM islands
GROUP BY id, buildingid, apartmenttypeid, monthlyrent, deposit, island
