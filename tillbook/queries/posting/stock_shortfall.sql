WITH needs AS (
    SELECT l.sku, upper(coalesce(assigned, w.warehouse)) AS warehouse,
           CAST(sum(abs(l.qty)) AS DECIMAL(28, 4)) AS needed, count(DISTINCT txn_key) AS transactions
    FROM ${ledger_lines} l
    JOIN delivery_errors e USING (txn_key, line_no)
    LEFT JOIN ${warehouse_lists} w ON w.drawer = upper(l.drawer) AND w.store_no = l.store_no
     AND w.duty_type = upper(coalesce(l.duty_type, l.trans_type, 'DF')) AND priority = 1
    WHERE unposted AND NOT is_fee AND NOT is_service AND starts_with(message, '[Insufficient Inventory]')
    GROUP BY ALL)
SELECT n.*, CAST(coalesce(s.available, 0) AS DECIMAL(18, 4)) AS available,
       CAST(needed - coalesce(s.available, 0) AS DECIMAL(28, 4)) AS shortfall
FROM needs n LEFT JOIN ${stock_availability} s USING (sku, warehouse)
WHERE n.warehouse IS NOT NULL AND shortfall > 0
