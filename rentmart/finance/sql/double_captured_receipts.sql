SELECT
  id AS receipt_id,
  first(id) OVER payment AS original_id,
  code AS reference,
  receiptamount AS amount,
  coalesce(tenancyid = first(tenancyid) OVER payment, false) AS same_tenancy
FROM coded_receipts
WHERE code IS NOT NULL AND receiptamount IS NOT NULL
WINDOW payment AS (PARTITION BY code, receiptamount ORDER BY id)
QUALIFY receipt_id != original_id
