SELECT id, invoiceid AS invoice_id, item, amount, narration FROM current_invoice_items
