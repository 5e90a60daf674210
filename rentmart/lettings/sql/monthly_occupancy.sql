WITH unit_months AS (
  SELECT
    *,
    unnest(generate_series(
      (SELECT date_trunc('month', min(tenancyfrom))::TIMESTAMP FROM tenancy_periods),
      (SELECT day::TIMESTAMP FROM tenants_report),
      INTERVAL 1 MONTH
    ))::DATE AS month
  FROM current_apartments
)
SELECT
  buildingid AS building_id,
  month,
  count(*) AS units,
  count(*) FILTER (is_occupied) AS occupied_units,
  occupied_units / units AS occupancy_rate,
  coalesce(sum(monthlyrent) FILTER (NOT is_occupied), 0)::DECIMAL(24, 2) AS vacant_rent
FROM (
  SELECT
    *,
    EXISTS (
      FROM tenancy_periods t
      WHERE t.apartmentid = u.id
        AND last_day(month) BETWEEN tenancyfrom AND coalesce(tenancyto, DATE '9999-12-31')
    ) AS is_occupied
  FROM unit_months u
)
GROUP BY buildingid, month
