WITH facts (id, idnumber) AS (
  SELECT tenancyid, idnumber FROM current_invoices
  UNION ALL SELECT tenancyid, idnumber FROM current_receipts
  UNION ALL SELECT tenantid, idnumber FROM current_utility_bills
  UNION ALL SELECT tenancyid, NULL FROM current_exits
)
SELECT
  id AS tenant_id,
  false AS is_inferred,
  identificationnumber AS id_number,
  (SELECT count(*) FROM facts f WHERE f.id = t.id) AS fact_rows
FROM current_tenants t
UNION ALL
SELECT id, true, min(lower(trim(idnumber, ' '))) FILTER (regexp_matches(idnumber, '\d')), count(*)
FROM facts ANTI JOIN current_tenants USING (id)
WHERE id IS NOT NULL
GROUP BY id
