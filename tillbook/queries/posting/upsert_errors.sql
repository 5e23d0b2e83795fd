WITH answered AS (
    SELECT l.*, a.succeeded, '[ERP Error] ' || a.error AS message
    FROM ${ledger_lines} l JOIN ${answers} a ON a.request_kind = 'document' AND a.txn_key = l.txn_key
    WHERE unposted),
refused AS (
    SELECT txn_key, line_no, arg_min(store, place) AS store, arg_min(sold_at, place) AS sold_at,
           arg_min(list_price, place) AS list_price, arg_max(sku, place) AS sku,
           arg_max(qty, place) AS qty, arg_max(amount, place) AS amount, max(message) AS message
    FROM answered WHERE NOT succeeded AND NOT is_fee AND NOT is_service GROUP BY ALL),
remaining AS (
    FROM delivery_errors ANTI JOIN (FROM answered WHERE succeeded) USING (txn_key, line_no))
SELECT txn_key, line_no, coalesce(e.store, r.store) AS store, coalesce(e.sold_at, r.sold_at) AS sold_at,
       coalesce(r.sku, e.sku) AS sku, coalesce(r.qty, e.qty) AS qty,
       coalesce(e.list_price, r.list_price) AS list_price, coalesce(r.amount, e.amount) AS amount,
       coalesce(r.message, e.message) AS message,
       CASE WHEN e.message IS NULL THEN 'inserted' WHEN r.message IS NULL THEN 'kept' ELSE 'updated' END
           AS change
FROM remaining e FULL JOIN refused r USING (txn_key, line_no)
