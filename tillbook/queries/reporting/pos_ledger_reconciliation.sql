WITH p AS (
    FROM (SELECT * REPLACE (upper(trim(drawer, E' \t\r\n')) AS drawer) FROM ${eligible_rows})
    QUALIFY row_number() OVER (
        PARTITION BY store, drawer, seq, line_no ORDER BY transaction_id DESC, item_line_id DESC) = 1),
l AS (
    FROM (SELECT * REPLACE (upper(trim(drawer, E' \t\r\n')) AS drawer) FROM ${ledger_lines})
    QUALIFY row_number() OVER (PARTITION BY store, drawer, seq, line_no ORDER BY ledger_id) = 1)
SELECT store, drawer, seq, line_no,
       CASE WHEN ledger_id IS NULL THEN 'pos_only'
            WHEN transaction_id IS NULL THEN 'ledger_only'
            WHEN p.sku <> l.sku OR p.qty <> l.qty OR p.amount <> l.amount THEN 'changed' END AS status,
       p.sku AS pos_sku, l.sku AS ledger_sku, p.qty AS pos_qty, l.qty AS ledger_qty,
       p.amount AS pos_amount, l.amount AS ledger_amount, coalesce(l.posted, false) AS posted
FROM p FULL JOIN l USING (store, drawer, seq, line_no)
WHERE status IS NOT NULL
