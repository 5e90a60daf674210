SELECT
  id AS tenancy_id,
  (SELECT count(*) FROM billed_invoices WHERE tenancyid = t.id) AS invoice_count,
  (SELECT coalesce(sum(billed), 0) FROM billed_invoices WHERE tenancyid = t.id)::DECIMAL(24, 2)
    AS billed,
  (SELECT count(*) FROM live_receipts WHERE tenancyid = t.id) AS receipt_count,
  (SELECT coalesce(sum(receiptamount), 0) FROM live_receipts WHERE tenancyid = t.id)::DECIMAL(24, 2)
    AS paid,
  (SELECT max(transactiondate) FROM live_receipts WHERE tenancyid = t.id) AS last_paid_at,
  (SELECT coalesce(sum(balance), 0) FROM account_balances WHERE tenancyid = t.id)::DECIMAL(24, 2)
    AS balance,
  (
    SELECT coalesce(sum(list_sum([water, electricity, garbage, otherfees])), 0)
    FROM live_utility_bills
    WHERE tenantid = t.id
  )::DECIMAL(24, 2) AS utility_total,
  (SELECT max(effectivedate) FROM live_exits WHERE tenancyid = t.id) AS moved_out_on,
  (SELECT count(*) FROM current_tenancy_documents WHERE tenantid = t.id) AS document_count
FROM current_tenants t
