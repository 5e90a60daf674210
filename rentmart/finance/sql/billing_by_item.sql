SELECT
  date_trunc('month', invoicedate)::DATE AS month,
  count(DISTINCT invoiceid) AS invoice_count,
  coalesce(sum(amount) FILTER (kind = 'rent'), 0)::DECIMAL(24, 2) AS rent,
  coalesce(sum(amount) FILTER (kind = 'service charge'), 0)::DECIMAL(24, 2) AS service_charge,
  coalesce(sum(amount) FILTER (kind = 'water'), 0)::DECIMAL(24, 2) AS water,
  coalesce(sum(amount) FILTER (kind = 'deposit'), 0)::DECIMAL(24, 2) AS deposit,
  (coalesce(sum(amount), 0) - rent - service_charge - water - deposit)::DECIMAL(24, 2) AS other,
  coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total
FROM (SELECT invoiceid, amount, lower(trim(item, ' ')) AS kind FROM current_invoice_items)
JOIN live_invoices i ON i.id = invoiceid
GROUP BY month
