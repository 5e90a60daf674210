WITH RECURSIVE entries (tenancyid, day, charged, received) AS (
  SELECT tenancyid, invoicedate, billed, 0::DECIMAL(14, 2) FROM billed_invoices
  UNION ALL
  SELECT tenancyid, transactiondate::DATE, 0, coalesce(receiptamount, 0) FROM live_receipts
),
monthly AS MATERIALIZED (
  SELECT
    tenancyid,
    datediff('month', date_trunc('month', day), (SELECT day FROM invoices_report)) AS months_ago,
    sum(charged) AS charged,
    sum(received) AS received
  FROM entries
  WHERE tenancyid IS NOT NULL AND day <= (SELECT last_day(day) FROM invoices_report)
  GROUP BY 1, 2
),
balances (tenancyid, months_ago, cents) AS (
  SELECT tenancyid, max(months_ago) + 1, 0::HUGEINT FROM monthly GROUP BY tenancyid
  UNION ALL
  SELECT
    b.tenancyid,
    b.months_ago - 1,
    cents + (greatest(cents, 0) * 15 + 500) // 1000
      + coalesce((charged - received) * 100, 0)::HUGEINT
  FROM balances b
  LEFT JOIN monthly m ON m.tenancyid = b.tenancyid AND m.months_ago = b.months_ago - 1
  WHERE b.months_ago > 0
)
SELECT
  m.tenancyid AS tenancy_id,
  (max(m.months_ago) + 1)::INTEGER AS months,
  sum(charged)::DECIMAL(24, 2) AS billed,
  sum(received)::DECIMAL(24, 2) AS paid,
  (cents::DECIMAL(36, 0) * 0.01 - billed + paid)::DECIMAL(38, 2) AS interest,
  (cents::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS closing_balance
FROM monthly m
JOIN balances b ON b.tenancyid = m.tenancyid AND b.months_ago = 0
GROUP BY m.tenancyid, cents
