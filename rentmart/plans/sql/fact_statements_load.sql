SELECT
  mpesaid AS mpesa_id, transactiondate AS transaction_date, amount,
  transactiontype AS transaction_type, tenantid AS tenant_id
FROM current_mpesa_statements
