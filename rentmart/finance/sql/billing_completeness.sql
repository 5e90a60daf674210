WITH months AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(invoicedate))::TIMESTAMP FROM live_invoices),
    (SELECT day::TIMESTAMP FROM invoices_report),
    INTERVAL 1 MONTH
  ))::DATE AS month
)
SELECT
  t.id AS tenancy_id,
  month,
  count(i.id) AS invoice_count,
  CASE WHEN invoice_count = 0 THEN 'missing' ELSE 'multiple' END AS finding
FROM tenancy_periods t
JOIN months ON tenancyfrom <= last_day(month) AND coalesce(tenancyto, month) >= month
LEFT JOIN live_invoices i ON i.tenancyid = t.id AND date_trunc('month', invoicedate) = month
GROUP BY t.id, month
HAVING invoice_count != 1
