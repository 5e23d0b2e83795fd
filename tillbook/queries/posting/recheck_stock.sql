WITH lines AS (
    SELECT l.*, abs(e.qty) AS needed
    FROM ${ledger_lines} l JOIN delivery_errors e USING (txn_key, line_no)
    WHERE contains(lower(e.message), 'insufficient inventory')),
fits AS (
    SELECT ledger_id, arg_min(w.warehouse, priority) AS fitting
    FROM lines l
    JOIN ${warehouse_lists} w ON w.drawer = upper(l.drawer) AND w.store_no = l.store_no
     AND w.duty_type = upper(coalesce(l.duty_type, l.trans_type, 'DF'))
    LEFT JOIN ${stock_availability} s ON s.sku = l.sku AND s.warehouse = upper(w.warehouse)
    WHERE NOT is_service AND assigned IS NULL AND coalesce(s.available, 0) >= needed
    GROUP BY ledger_id),
tested AS (
    SELECT ledger_id, txn_key, line_no, needed, fitting,
           CASE WHEN is_service THEN true
                WHEN assigned IS NOT NULL THEN coalesce(s.available, 0) >= needed
                ELSE fitting IS NOT NULL END AS passes
    FROM lines l
    LEFT JOIN fits USING (ledger_id)
    LEFT JOIN ${stock_availability} s ON s.sku = l.sku AND s.warehouse = upper(l.assigned))
SELECT ledger_id, txn_key, line_no, needed, passes,
       CASE WHEN bool_and(passes) OVER (PARTITION BY txn_key ORDER BY line_no, ledger_id)
            THEN fitting END AS saved_warehouse,
       bool_and(passes) OVER (PARTITION BY txn_key) AS released
FROM tested
