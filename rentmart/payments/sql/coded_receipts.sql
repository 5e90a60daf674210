SELECT
  *,
  CASE WHEN regexp_matches(referenceno, '[0-9]') THEN lower(trim(referenceno, ' ')) END AS code,
  nullif(lower(trim(paymentmode, ' ')), '') AS mode
FROM live_receipts
