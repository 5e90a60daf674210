WITH collected AS (
  SELECT
    i.id,
    i.duedate,
    i.billed,
    days,
    least(greatest(coalesce(sum(r.receiptamount), 0), 0), i.billed) AS paid
  FROM (SELECT *, unnest([0, 30, 60, 90]) AS days FROM billed_invoices) i
  LEFT JOIN live_receipts r ON r.invoiceid = i.id AND r.transactiondate::DATE <= i.duedate + days
  WHERE i.billed > 0 AND i.duedate IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
points AS (
  SELECT
    date_trunc('month', duedate)::DATE AS month,
    days,
    count(*) AS invoices,
    sum(billed) AS due,
    CASE WHEN max(duedate) + days <= (SELECT day FROM receipts_report)
      THEN sum(paid)::DOUBLE / sum(billed)::DOUBLE
    END AS share
  FROM collected
  GROUP BY 1, 2
)
SELECT
  month,
  invoices AS invoice_count,
  due::DECIMAL(24, 2) AS billed,
  max(share) FILTER (days = 0) AS by_due_date,
  max(share) FILTER (days = 30) AS within_30,
  max(share) FILTER (days = 60) AS within_60,
  max(share) FILTER (days = 90) AS within_90
FROM points
GROUP BY month, invoices, due
