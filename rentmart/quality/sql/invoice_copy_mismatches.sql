WITH copies (invoice_id, field, invoice_value, master_value) AS (
  SELECT i.id, 'apartmentno', i.apartmentno, a.apartmentnumber
  FROM current_invoices i JOIN current_apartments a ON a.id = i.apartmentid
  UNION ALL
  SELECT i.id, 'buildingno', i.buildingno, b.buildingnumber
  FROM current_invoices i
  JOIN current_apartments a ON a.id = i.apartmentid
  JOIN current_buildings b ON b.id = a.buildingid
  UNION ALL
  SELECT i.id, 'idnumber', i.idnumber, t.identificationnumber
  FROM current_invoices i JOIN current_tenants t ON t.id = i.tenancyid
)
SELECT * FROM copies
WHERE nullif(lower(trim(invoice_value, ' ')), '') != nullif(lower(trim(master_value, ' ')), '')
