SELECT
  i.id AS invoice_id,
  i.tenancyid AS tenancy_id,
  i.billed::DECIMAL(24, 2) AS billed,
  coalesce(sum(r.receiptamount), 0)::DECIMAL(24, 2) AS paid,
  (i.billed - paid)::DECIMAL(24, 2) AS outstanding,
  count(r.id) AS receipt_count,
  max(r.transactiondate) AS last_paid_at,
  i.arrearamount AS arrear_amount
FROM billed_invoices i
LEFT JOIN live_receipts r ON r.invoiceid = i.id
GROUP BY i.id, i.tenancyid, i.billed, i.arrearamount
