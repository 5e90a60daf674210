SELECT snapshot_ts::DATE AS snapshot_date, id, invoiceid AS invoice_id, item, amount
FROM typed_invoice_items
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY snapshot_ts::DATE)
