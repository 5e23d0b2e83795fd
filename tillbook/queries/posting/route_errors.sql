SELECT ledger_id, l.txn_key, l.line_no,
       CASE WHEN outcome = 'fee_only' THEN -2 ELSE -1 END::BIGINT AS doc_num,
       CASE WHEN outcome = 'fee_only' THEN 0 ELSE doc_entry END AS doc_entry,
       CASE WHEN outcome = 'no_stock' THEN 'no_stock' WHEN outcome <> 'fee_only' THEN 'unmapped' END
           AS error_class,
       NOT is_fee AND NOT is_service AS quarantined
FROM ${pending} l
JOIN ${transaction_outcomes} o USING (txn_key)
LEFT JOIN ${allocate_warehouses} a USING (ledger_id)
WHERE outcome <> 'ready' AND (outcome <> 'no_stock' OR rule = 'no_stock')
