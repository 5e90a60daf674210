WITH records (table_name, row_key, raw, parsed) AS (
  SELECT 'apartments', r.id::VARCHAR, to_json(r), to_json(t)
  FROM newest_apartments r JOIN current_apartments t ON t.id = r.id
  UNION ALL
  SELECT 'tenants', r.id::VARCHAR, to_json(r), to_json(t)
  FROM newest_tenants r JOIN current_tenants t ON t.id = r.id
  UNION ALL
  SELECT 'invoices', r.id::VARCHAR, to_json(r), to_json(t)
  FROM newest_invoices r JOIN current_invoices t ON t.id = r.id
  UNION ALL
  SELECT 'invoice_items', r.id::VARCHAR, to_json(r), to_json(t)
  FROM newest_invoice_items r JOIN current_invoice_items t ON t.id = r.id
  UNION ALL
  SELECT 'receipts', r.id::VARCHAR, to_json(r), to_json(t)
  FROM newest_receipts r JOIN current_receipts t ON t.id = r.id
  UNION ALL
  SELECT 'utility_bills', r.id::VARCHAR, to_json(r), to_json(t)
  FROM newest_utility_bills r JOIN current_utility_bills t ON t.id = r.id
  UNION ALL
  SELECT 'exits', r.id::VARCHAR, to_json(r), to_json(t)
  FROM newest_exits r JOIN current_exits t ON t.id = r.id
  UNION ALL
  SELECT 'mpesa_statements', r.mpesaid::VARCHAR, to_json(r), to_json(t)
  FROM newest_mpesa_statements r JOIN current_mpesa_statements t ON t.mpesaid = r.mpesaid
),
kinds (column_name, expected) AS (
  VALUES
    ('floorno', 'whole'),
    ('monthlyrent', 'money'),
    ('deposit', 'money'),
    ('tenancyfrom', 'date'),
    ('tenancyto', 'date'),
    ('invoicedate', 'date'),
    ('duedate', 'date'),
    ('arrearamount', 'money'),
    ('amount', 'money'),
    ('transactiondate', 'time'),
    ('receiptamount', 'money'),
    ('water', 'money'),
    ('electricity', 'money'),
    ('garbage', 'money'),
    ('otherfees', 'money'),
    ('exitdate', 'date'),
    ('effectivedate', 'date'),
    ('depositpayable', 'money'),
    ('charges', 'money'),
    ('datepaid', 'date'),
    ('netrefundable', 'money')
)
SELECT DISTINCT table_name, row_key, column_name, expected, raw ->> column_name AS raw_value
FROM (SELECT *, unnest(json_keys(raw)) AS column_name FROM records)
JOIN kinds USING (column_name)
WHERE (raw ->> column_name) IS NOT NULL AND (parsed ->> column_name) IS NULL
