SELECT ledger_id, txn_key, line_no, sold_at, doc_num
FROM ${ledger_lines}
WHERE txn_key NOT IN (SELECT txn_key FROM delivery_errors)
QUALIFY NOT bool_or(unposted) OVER (PARTITION BY txn_key)
