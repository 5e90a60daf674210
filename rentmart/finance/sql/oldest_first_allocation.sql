WITH debts AS (
  SELECT
    tenancyid, id, billed,
    sum(billed) OVER (PARTITION BY tenancyid ORDER BY invoicedate, id) AS billed_so_far
  FROM billed_invoices
  WHERE tenancyid IS NOT NULL AND invoicedate IS NOT NULL AND billed > 0
),
payments AS (
  SELECT
    tenancyid, id, receiptamount AS paid,
    sum(receiptamount) OVER (PARTITION BY tenancyid ORDER BY transactiondate, id) AS paid_so_far
  FROM live_receipts
  WHERE tenancyid IS NOT NULL AND transactiondate IS NOT NULL AND receiptamount > 0
),
shares (receipt_id, invoice_id, tenancy_id, allocated) AS (
  SELECT
    p.id, d.id, tenancyid,
    least(paid_so_far, billed_so_far) - greatest(paid_so_far - paid, billed_so_far - billed)
  FROM payments p JOIN debts d USING (tenancyid)
  UNION ALL
  SELECT
    id, NULL, tenancyid,
    least(
      paid,
      paid_so_far - (SELECT coalesce(sum(billed), 0) FROM debts d WHERE d.tenancyid = p.tenancyid)
    )
  FROM payments p
)
SELECT * REPLACE (allocated::DECIMAL(14, 2) AS allocated) FROM shares WHERE allocated > 0
