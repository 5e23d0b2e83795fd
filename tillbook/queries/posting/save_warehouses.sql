WITH choices AS (
    SELECT ledger_id, a.warehouse AS choice
    FROM ${allocate_warehouses} a JOIN ${ledger_lines} l USING (ledger_id)
    QUALIFY rule IN ('return', 'service', 'stock')
        AND NOT bool_or(rule = 'unmapped') OVER (PARTITION BY l.txn_key ORDER BY place))
SELECT ledger_id, txn_key, coalesce(choice, warehouse) AS warehouse, choice IS NOT NULL AS saved
FROM ${ledger_lines} LEFT JOIN choices USING (ledger_id)
WHERE unposted
