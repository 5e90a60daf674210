SELECT
  b.buildingid AS building_id,
  count(*) AS refunds,
  sum(netrefundable)::DECIMAL(24, 2) AS amount,
  count(*) FILTER (waited > 30) AS overdue_refunds,
  coalesce(sum(netrefundable) FILTER (waited > 30), 0)::DECIMAL(24, 2) AS overdue_amount,
  max(waited)::INTEGER AS longest_wait_days
FROM (SELECT *, (SELECT day FROM exits_report) - effectivedate AS waited FROM live_exits) e
LEFT JOIN tenancy_buildings b ON b.tenancyid = e.tenancyid
WHERE waited >= 0 AND netrefundable > 0 AND datepaid IS NULL
GROUP BY b.buildingid
