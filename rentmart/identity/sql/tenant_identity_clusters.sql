WITH RECURSIVE identifiers (id, kind, value) AS MATERIALIZED (
  SELECT id, 'identity', lower(trim(identificationnumber, ' '))
  FROM current_tenants WHERE regexp_matches(identificationnumber, '\d')
  UNION ALL
  SELECT
    id, 'phone', nullif(regexp_extract(regexp_replace(phonenumber, '\D', '', 'g'), '\d{9}$'), '')
  FROM current_tenants
  UNION ALL
  SELECT id, 'email', lower(trim(emailaddress, ' '))
  FROM current_tenants WHERE contains(emailaddress, '@')
),
links AS MATERIALIZED (
  SELECT DISTINCT a.id, b.id AS linked FROM identifiers a JOIN identifiers b USING (kind, value)
),
reached (id, other) AS (
  SELECT id, id FROM current_tenants
  UNION
  SELECT r.id, l.linked FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS tenant_id, min(other) AS person_id, count(*) AS tenancy_count FROM reached GROUP BY id
