SELECT
  i.id AS invoice_id,
  i.apartmentid AS apartment_id,
  i.invoicedate AS invoice_date,
  a.snapshot_ts AS listed_at,
  a.monthlyrent AS listed_rent,
  coalesce(r.rent, 0)::DECIMAL(24, 2) AS billed_rent,
  (coalesce(r.rent, 0) - a.monthlyrent)::DECIMAL(24, 2) AS difference
FROM live_invoices i
LEFT JOIN typed_apartments a ON a.id = i.apartmentid AND a.snapshot_ts::DATE <= i.invoicedate
LEFT JOIN (
  SELECT invoiceid, sum(amount) AS rent
  FROM current_invoice_items
  WHERE lower(trim(item, ' ')) = 'rent'
  GROUP BY invoiceid
) r ON r.invoiceid = i.id
QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY a.snapshot_ts DESC) = 1
