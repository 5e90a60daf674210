WITH numbers (table_name, id, key_name, scope, number) AS (
  SELECT 'apartment_types', id, NULL, NULL, NULL FROM newest_apartment_types
  UNION ALL SELECT 'identification_types', id, NULL, NULL, NULL FROM newest_identification_types
  UNION ALL SELECT 'buildings', id, 'buildingnumber', '', buildingnumber FROM newest_buildings
  UNION ALL SELECT 'apartments', id, 'apartmentnumber', buildingid || '/', apartmentnumber
    FROM newest_apartments
  UNION ALL SELECT 'tenants', id, 'tenancyno', '', tenancyno FROM newest_tenants
  UNION ALL SELECT 'invoices', id, 'invoiceno', '', invoiceno FROM newest_invoices
  UNION ALL SELECT 'receipts', id, 'receiptno', '', receiptno FROM newest_receipts
  UNION ALL SELECT 'exits', id, 'exitno', '', exitno FROM newest_exits
)
SELECT table_name, key_name, key_value, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (
  SELECT table_name, id, 'id' AS key_name, id::VARCHAR AS key_value FROM numbers
  UNION ALL
  SELECT table_name, id, key_name, scope || nullif(lower(trim(number, ' ')), '') FROM numbers
)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_name, key_value
HAVING count(*) > 1
