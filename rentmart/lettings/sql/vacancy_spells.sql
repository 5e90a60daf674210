WITH lets AS (
  SELECT apartmentid, tenancyfrom, tenancyto, (SELECT day FROM tenants_report) AS until
  FROM tenancy_periods
  WHERE apartmentid IN (SELECT id FROM current_apartments)
),
spells AS (
  SELECT DISTINCT
    apartmentid,
    until,
    tenancyto + 1 AS vacant_from,
    least(until, (
      SELECT min(o.tenancyfrom) - 1
      FROM lets o
      WHERE o.apartmentid = t.apartmentid AND o.tenancyfrom > t.tenancyto
    )) AS vacant_to
  FROM lets t
  WHERE tenancyto < until AND NOT EXISTS (
    FROM lets o
    WHERE o.apartmentid = t.apartmentid
      AND t.tenancyto + 1 BETWEEN o.tenancyfrom AND coalesce(o.tenancyto, DATE '9999-12-31')
  )
)
SELECT
  apartmentid AS apartment_id,
  vacant_from,
  vacant_to,
  (vacant_to - vacant_from + 1)::INTEGER AS vacant_days,
  vacant_to = until AS is_ongoing
FROM spells
