SELECT
  id, exitno AS exit_no, exitdate AS exit_date, tenancyid AS tenancy_id,
  effectivedate AS effective_date, depositpayable AS deposit_payable, status, charges,
  datepaid AS date_paid, netrefundable AS net_refundable
FROM current_exits
