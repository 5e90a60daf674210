SELECT
  r.id AS receipt_id,
  l.mpesaid AS mpesa_id,
  l.transactiondate AS line_time,
  count(l.mpesaid) OVER (PARTITION BY r.id) AS candidate_count
FROM coded_receipts r
LEFT JOIN (FROM payment_lines ANTI JOIN coded_receipts USING (code)) l
  ON l.tenantid = r.tenancyid
  AND l.amount = r.receiptamount
  AND abs(epoch_us(l.transactiondate) - epoch_us(r.transactiondate)) <= 86400000000
WHERE r.mode = 'mobile money' AND r.code IS NULL
QUALIFY row_number() OVER (
  PARTITION BY r.id
  ORDER BY
    abs(epoch_us(l.transactiondate) - epoch_us(r.transactiondate)), l.transactiondate, l.mpesaid
) = 1
