SELECT
  tenancyid AS tenancy_id,
  count(*) AS open_invoices,
  coalesce(sum(owed) FILTER (age < 1), 0)::DECIMAL(24, 2) AS not_due,
  coalesce(sum(owed) FILTER (age >= 1 AND age < 31), 0)::DECIMAL(24, 2) AS days_1_30,
  coalesce(sum(owed) FILTER (age >= 31 AND age < 61), 0)::DECIMAL(24, 2) AS days_31_60,
  coalesce(sum(owed) FILTER (age >= 61 AND age < 91), 0)::DECIMAL(24, 2) AS days_61_90,
  coalesce(sum(owed) FILTER (age >= 91), 0)::DECIMAL(24, 2) AS over_90,
  coalesce(sum(owed) FILTER (age IS NULL), 0)::DECIMAL(24, 2) AS undated,
  sum(owed)::DECIMAL(24, 2) AS total
FROM (
  SELECT
    tenancyid,
    (SELECT day FROM invoices_report) - duedate AS age,
    billed - (SELECT coalesce(sum(receiptamount), 0) FROM live_receipts WHERE invoiceid = i.id)
      AS owed
  FROM billed_invoices i
)
WHERE owed > 0
GROUP BY tenancyid
