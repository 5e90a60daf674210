WITH charges AS (
  FROM live_utility_bills UNPIVOT (amount FOR utility IN (water, electricity, garbage, otherfees))
)
SELECT
  buildingid AS building_id,
  utility,
  count(*) AS bill_count,
  sum(amount)::DECIMAL(24, 2) AS total,
  median(amount::DOUBLE) AS median_amount,
  sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY buildingid), 0)::DOUBLE AS share
FROM charges
LEFT JOIN tenancy_buildings ON tenancyid = tenantid
GROUP BY buildingid, utility
