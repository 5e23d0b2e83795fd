WITH RECURSIVE lines AS MATERIALIZED ${eligible_rows},
uploads AS (
    SELECT *, row_number() OVER (ORDER BY sold_at, transaction_id) AS turn
    FROM (FROM lines
          QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no, item_line_id) = 1)),
receipts AS (
    FROM lines WHERE is_refund AND return_drawer IS NOT NULL AND return_ticket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no, item_line_id) = 1),
parents AS MATERIALIZED (
    SELECT u.transaction_id, p.transaction_id AS parent_id
    FROM uploads u
    JOIN receipts r USING (transaction_id)
    ASOF JOIN uploads p ON p.store = u.store AND upper(p.drawer) = upper(r.return_drawer)
     AND p.ticket::VARCHAR = r.return_ticket AND u.turn > p.turn),
walk(transaction_id, reached, steps) AS (
    SELECT DISTINCT transaction_id, transaction_id, 0 FROM lines WHERE is_refund
    UNION ALL
    SELECT w.transaction_id, parent_id, steps + 1 FROM walk w JOIN parents p ON p.transaction_id = reached)
SELECT transaction_id, parent_id, arg_max(reached, steps) AS root_id, max(steps) AS depth
FROM walk LEFT JOIN parents USING (transaction_id) GROUP BY ALL
