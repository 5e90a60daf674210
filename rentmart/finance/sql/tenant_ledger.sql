WITH entries (tenancy_id, entry_date, entry_type, source_id, amount) AS (
  SELECT tenancyid, invoicedate, 'invoice', id, billed FROM billed_invoices
  UNION ALL
  SELECT tenancyid, transactiondate::DATE, 'receipt', id, -receiptamount FROM live_receipts
)
SELECT
  tenancy_id,
  row_number() OVER account AS entry_no,
  entry_date,
  entry_type,
  source_id,
  amount::DECIMAL(24, 2) AS amount,
  (sum(amount) OVER account)::DECIMAL(24, 2) AS balance
FROM entries
WHERE tenancy_id IS NOT NULL AND entry_date IS NOT NULL AND amount IS NOT NULL
WINDOW account AS (PARTITION BY tenancy_id ORDER BY entry_date, entry_type, source_id)
