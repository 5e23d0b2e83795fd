SELECT l.txn_key, CAST(row_number() OVER (PARTITION BY l.txn_key ORDER BY place) - 1 AS INTEGER) AS position,
       h.doc_kind, h.card_code, h.branch_id, h.business_date AS doc_date,
       CASE WHEN upper(h.trans_type) = 'DP' THEN 'Duty Paid' ELSE 'Duty Free' END AS duty_label,
       h.drawer, h.ticket_no AS reference, item_code, quantity, unit_price, a.warehouse
FROM ${pending} l
JOIN ${price_document_lines} p USING (ledger_id)
JOIN ${allocate_warehouses} a USING (ledger_id)
JOIN ${transaction_headers} h ON h.txn_key = l.txn_key
JOIN ${transaction_outcomes} o ON o.txn_key = l.txn_key AND o.outcome = 'ready'
