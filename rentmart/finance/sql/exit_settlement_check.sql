SELECT
  e.id AS exit_id,
  e.tenancyid AS tenancy_id,
  netrefundable AS net_refundable,
  (depositpayable - charges)::DECIMAL(24, 2) AS expected_refund,
  CASE
    WHEN expected_refund IS NULL OR netrefundable IS NULL THEN 'unknown'
    WHEN expected_refund = netrefundable THEN 'ok'
    ELSE 'mismatch'
  END AS verdict,
  coalesce(balance, 0)::DECIMAL(24, 2) AS account_balance,
  (expected_refund - greatest(account_balance, 0))::DECIMAL(24, 2) AS refund_after_arrears
FROM live_exits e
LEFT JOIN account_balances b ON b.tenancyid = e.tenancyid
