SELECT
  i.*,
  (SELECT coalesce(sum(amount), 0) FROM current_invoice_items WHERE invoiceid = i.id) AS billed
FROM live_invoices i
