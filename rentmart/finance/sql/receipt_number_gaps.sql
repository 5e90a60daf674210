WITH serials AS (
  SELECT DISTINCT
    upper(split_part(trim(receiptno, ' '), '-', 1)) AS series,
    TRY_CAST(split_part(trim(receiptno, ' '), '-', 2) AS BIGINT) AS serial
  FROM current_receipts
  WHERE regexp_full_match(trim(receiptno, ' '), '[A-Za-z]+-\d{1,18}')
)
SELECT
  series,
  serial + 1 AS gap_from,
  lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS gap_to,
  gap_to - gap_from + 1 AS missing_count
FROM serials
QUALIFY missing_count > 0
