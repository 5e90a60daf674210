SELECT
  i.id,
  i.tenancyid,
  i.duedate,
  i.billed > coalesce(sum(r.receiptamount) FILTER (r.transactiondate::DATE <= i.duedate), 0)
    AS is_late,
  i.billed > coalesce(sum(r.receiptamount), 0) AS is_unpaid,
  count(r.id) AS receipt_count
FROM billed_invoices i
LEFT JOIN live_receipts r ON r.invoiceid = i.id
WHERE i.duedate < (SELECT day FROM invoices_report)
GROUP BY i.id, i.tenancyid, i.duedate, i.billed
