WITH lines AS (
    SELECT ledger_id, l.txn_key, l.sku, a.warehouse, rule, qty, turn,
           CAST(coalesce(s.available, 0) AS DECIMAL(18, 4)) AS available
    FROM (SELECT *, min(place) OVER (PARTITION BY txn_key) AS turn FROM ${pending}) l
    JOIN ${allocate_warehouses} a USING (ledger_id)
    JOIN ${transaction_outcomes} o ON o.txn_key = l.txn_key AND outcome = 'ready' AND doc_kind = 'delivery'
    LEFT JOIN ${stock_availability} s ON s.sku = l.sku AND s.warehouse = upper(a.warehouse)),
queued AS (
    SELECT *, CAST(coalesce(sum(abs(qty)) OVER earlier, 0) AS DECIMAL(28, 4)) AS prior_demand
    FROM lines
    WINDOW earlier AS (
        PARTITION BY sku, upper(warehouse) ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT ledger_id, txn_key, sku, warehouse, available, prior_demand,
       bool_or(prior_demand + qty > available) OVER (PARTITION BY txn_key) AS deferred
FROM queued WHERE rule = 'stock'
