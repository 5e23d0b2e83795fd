SELECT ledger_id, txn_key, store, drawer, seq
FROM sales_ledger ORDER BY ledger_id LIMIT 5
