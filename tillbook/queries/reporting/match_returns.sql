WITH sales AS MATERIALIZED (SELECT DISTINCT * FROM ${eligible_rows} WHERE NOT is_refund),
receipts AS (
    SELECT store, upper(drawer) AS drawer, ticket, sold_at, max(transaction_id) AS transaction_id
    FROM sales GROUP BY ALL),
traced AS (
    SELECT r.*, s.transaction_id AS origin_id
    FROM (FROM ${ledger_lines} WHERE is_return) r
    ASOF LEFT JOIN receipts s ON s.store = r.store AND s.drawer = upper(r.return_drawer)
     AND s.ticket::VARCHAR = nullif(r.return_ticket, '-1') AND r.sold_at >= s.sold_at),
bought AS (SELECT transaction_id AS origin_id, sku, sum(abs(qty)) AS units FROM sales GROUP BY ALL)
SELECT ledger_id, origin_id,
       CAST(CASE WHEN origin_id IS NOT NULL THEN coalesce(units, 0) END AS DECIMAL(28, 4)) AS sold_qty,
       CAST(CASE WHEN origin_id IS NOT NULL
                 THEN sum(abs(qty)) OVER (PARTITION BY origin_id, sku ORDER BY place)
            END AS DECIMAL(28, 4)) AS returned_qty,
       CASE WHEN return_ticket = '-1' THEN 'no_reference' WHEN origin_id IS NULL THEN 'not_found'
            WHEN sold_qty = 0 THEN 'not_sold' WHEN returned_qty > sold_qty THEN 'over_returned'
            ELSE 'matched' END AS status
FROM traced LEFT JOIN bought USING (origin_id, sku)
