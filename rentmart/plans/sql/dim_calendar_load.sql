WITH dates (day) AS (
  SELECT unnest([invoicedate, duedate]) FROM current_invoices
  UNION ALL
  SELECT transactiondate::DATE FROM current_receipts
  UNION ALL
  SELECT unnest([exitdate, effectivedate, datepaid]) FROM current_exits
  UNION ALL
  SELECT transactiondate::DATE FROM current_mpesa_statements
),
days AS (
  SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
  FROM (
    SELECT make_date(min(year(day)), 1, 1) AS first_day, make_date(max(year(day)), 12, 31) AS last_day
    FROM dates
  )
)
SELECT
  day,
  year(day)::INTEGER AS year,
  quarter(day)::INTEGER AS quarter,
  date_trunc('month', day)::DATE AS month,
  date_trunc('week', day)::DATE AS week,
  isodow(day)::INTEGER AS day_of_week,
  day = last_day(day) AS is_month_end
FROM days
