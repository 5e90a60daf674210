SELECT
  code AS reference,
  coalesce(l.n, 0) AS line_count,
  coalesce(r.n, 0) AS receipt_count,
  coalesce(l.amount, 0)::DECIMAL(24, 2) AS statement_amount,
  coalesce(r.amount, 0)::DECIMAL(24, 2) AS receipt_amount,
  CASE
    WHEN r.n IS NULL THEN 'statement_only'
    WHEN l.n IS NULL THEN 'receipt_only'
    WHEN l.n + r.n > 2 THEN 'repeated'
    WHEN l.amount = r.amount THEN 'matched'
    WHEN l.amount != r.amount THEN 'amount_differs'
    ELSE 'unreadable'
  END AS outcome
FROM (SELECT code, count(*) AS n, sum(amount) AS amount FROM payment_lines GROUP BY code) l
FULL JOIN (
  SELECT code, count(*) AS n, sum(receiptamount) AS amount
  FROM coded_receipts
  WHERE mode = 'mobile money'
  GROUP BY code
) r USING (code)
WHERE code IS NOT NULL
