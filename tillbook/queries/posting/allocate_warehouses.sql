WITH lines AS (
    SELECT p.*, h.doc_kind, h.card_code,
           first(p.store_no) OVER (PARTITION BY txn_key ORDER BY place) AS header_store
    FROM ${pending} p JOIN ${transaction_headers} h USING (txn_key)),
choices AS (
    SELECT ledger_id, arg_min(w.warehouse, priority) AS listed,
           arg_min(w.warehouse, priority) FILTER (coalesce(s.available, 0) >= l.qty) AS fitting
    FROM lines l
    JOIN ${warehouse_lists} w
      ON w.drawer = upper(l.drawer) AND w.store_no = l.header_store AND w.duty_type = upper(l.duty_type)
    LEFT JOIN ${stock_availability} s ON s.sku = l.sku AND s.warehouse = upper(w.warehouse)
    GROUP BY ledger_id)
SELECT ledger_id, txn_key, line_no,
       CASE WHEN assigned IS NOT NULL THEN 'override'
            WHEN listed IS NULL THEN 'unmapped'
            WHEN doc_kind = 'return' THEN 'return'
            WHEN is_service THEN 'service'
            WHEN fitting IS NOT NULL THEN 'stock'
            ELSE 'no_stock' END AS rule,
       CASE WHEN rule = 'override' THEN assigned
            WHEN rule IN ('return', 'service') THEN listed
            ELSE fitting END AS warehouse
FROM lines LEFT JOIN choices USING (ledger_id)
WHERE NOT is_fee AND card_code IS NOT NULL
