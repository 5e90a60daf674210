SELECT
  id AS receipt_id,
  receiptamount AS amount,
  (sum(receiptamount) OVER (ORDER BY id))::DECIMAL(24, 2) AS running_total,
  (
    (floor(running_total)::HUGEINT + 250000) // 500000
    - (floor(running_total - amount)::HUGEINT + 250000) // 500000
  )::BIGINT AS hits
FROM live_receipts
WHERE receiptamount > 0
QUALIFY hits > 0
