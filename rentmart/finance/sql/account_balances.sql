SELECT tenancyid, coalesce(sum(amount), 0) AS balance
FROM (
  SELECT tenancyid, billed AS amount FROM billed_invoices
  UNION ALL
  SELECT tenancyid, -receiptamount FROM live_receipts
)
GROUP BY tenancyid
