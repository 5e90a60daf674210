SELECT
  id AS bill_id,
  tenantid AS tenant_id,
  water,
  median((water * 100)::BIGINT) OVER recent / 100 AS baseline,
  water::DOUBLE / baseline AS ratio
FROM live_utility_bills
WHERE tenantid IS NOT NULL AND water IS NOT NULL
WINDOW recent AS (PARTITION BY tenantid ORDER BY id ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3
  AND baseline > 0
  AND (water * 100)::BIGINT > 3 * median((water * 100)::BIGINT) OVER recent
