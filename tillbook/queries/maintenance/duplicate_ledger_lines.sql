SELECT ledger_id, txn_key, amount, first(ledger_id) OVER sale AS keeper_id,
       CASE WHEN posted THEN 'reverse' ELSE 'delete' END AS action
FROM ${ledger_lines}
WINDOW sale AS (
    PARTITION BY store, upper(trim(drawer, E' \t\r\n')), seq, line_no ORDER BY posted DESC, ledger_id)
QUALIFY ledger_id <> keeper_id
