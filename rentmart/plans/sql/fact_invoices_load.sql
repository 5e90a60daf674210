SELECT
  id, invoiceno AS invoice_no, invoicedate AS invoice_date, tenancyid AS tenancy_id,
  cancelledby AS cancelled_by, createdby AS created_by, status, duedate AS due_date,
  apartmentno AS apartment_no, buildingno AS building_no, idnumber AS id_number,
  arrearamount AS arrear_amount
FROM current_invoices
