SELECT
  CASE grouping(buildingid, apartmenttypeid)
    WHEN 0 THEN 'type' WHEN 1 THEN 'building' ELSE 'total'
  END AS level,
  buildingid AS building_id,
  apartmenttypeid AS apartment_type_id,
  count(*) AS units,
  count(monthlyrent) AS priced_units,
  coalesce(sum(monthlyrent), 0)::DECIMAL(24, 2) AS rent_total,
  coalesce(sum(deposit), 0)::DECIMAL(24, 2) AS deposit_total,
  avg(monthlyrent)::DOUBLE AS mean_rent
FROM current_apartments
GROUP BY ROLLUP (buildingid, apartmenttypeid)
