SELECT
  i.id AS invoice_id, r.id AS receipt_id, i.tenancyid AS tenancy_id, apartmentid AS apartment_id,
  invoicedate AS invoice_date, i.status, duedate AS due_date, arrearamount AS arrear_amount,
  receiptamount AS paid_amount
FROM current_invoices i
LEFT JOIN current_receipts r ON r.invoiceid = i.id
