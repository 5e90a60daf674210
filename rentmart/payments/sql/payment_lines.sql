SELECT *, nullif(lower(trim(mpesaid, ' ')), '') AS code
FROM current_mpesa_statements
WHERE lower(trim(transactiontype, ' ')) = 'payment'
