SELECT
  buildingid AS building_id,
  (row_number() OVER (PARTITION BY buildingid ORDER BY balance DESC, tenancyid))::INTEGER
    AS debt_rank,
  tenancyid AS tenancy_id,
  balance::DECIMAL(24, 2) AS balance,
  balance::DOUBLE / (sum(balance) OVER (PARTITION BY buildingid))::DOUBLE AS share
FROM account_balances JOIN tenancy_buildings USING (tenancyid)
WHERE balance > 0 AND buildingid IS NOT NULL
QUALIFY debt_rank <= 5
