SELECT
  id, firstname AS first_name, othernames AS other_name, phonenumber AS phone_number, status,
  apartmentid AS apartment_id, tenancyto AS tenancy_to,
  min(snapshot_ts) OVER (PARTITION BY id) AS first_seen,
  snapshot_ts AS last_seen,
  count(*) OVER (PARTITION BY id) AS extract_count,
  snapshot_ts = max(snapshot_ts) OVER () AS in_newest
FROM typed_tenants
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY id)
