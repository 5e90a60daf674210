WITH entries (tenancyid, day, charged, received) AS (
  SELECT tenancyid, invoicedate, billed, 0 FROM billed_invoices
  UNION ALL
  SELECT tenancyid, transactiondate::DATE, 0, coalesce(receiptamount, 0) FROM live_receipts
),
months AS (
  SELECT
    buildingid,
    date_trunc('month', day)::DATE AS month,
    sum(charged)::DECIMAL(24, 2) AS billed,
    sum(received)::DECIMAL(24, 2) AS collected
  FROM entries LEFT JOIN tenancy_buildings USING (tenancyid)
  WHERE day IS NOT NULL
  GROUP BY ALL
)
SELECT
  buildingid AS building_id,
  month,
  buildingname AS building_name,
  billed,
  collected,
  collected::DOUBLE / nullif(billed, 0)::DOUBLE AS collection_rate,
  (sum(billed - collected) OVER (PARTITION BY buildingid ORDER BY month))::DECIMAL(24, 2)
    AS arrears_to_date
FROM months
LEFT JOIN current_buildings b ON b.id = buildingid
