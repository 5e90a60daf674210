SELECT
  id, receiptno AS receipt_no, transactiondate AS transaction_date, tenancyid AS tenancy_id,
  referenceno AS reference_no, paymentmode AS payment_mode, receiptamount AS receipt_amount,
  capturedby AS captured_by, narration, status, idnumber AS id_number, paybillno AS paybill_no,
  invoiceid AS invoice_id
FROM current_receipts
