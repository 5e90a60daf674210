WITH counted AS (
  SELECT
    date_trunc('month', transactiondate)::DATE AS month,
    receiptamount AS amount,
    snapshot_ts = (SELECT min(snapshot_ts) FROM receipts) AS is_before,
    snapshot_ts = (SELECT max(snapshot_ts) FROM receipts) AS is_now,
    id NOT IN (
      SELECT id FROM receipts WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM receipts)
    ) AS is_late
  FROM typed_receipts
  WHERE lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
    AND transactiondate < (SELECT date_trunc('month', min(snapshot_ts)) FROM receipts)
)
SELECT
  month,
  coalesce(sum(amount) FILTER (is_before), 0)::DECIMAL(24, 2) AS total_before,
  coalesce(sum(amount) FILTER (is_now), 0)::DECIMAL(24, 2) AS total_now,
  (total_now - total_before)::DECIMAL(24, 2) AS difference,
  count(*) FILTER (is_late) AS late_receipts,
  coalesce(sum(amount) FILTER (is_late), 0)::DECIMAL(24, 2) AS late_amount
FROM counted
WHERE is_before OR is_now
GROUP BY month
