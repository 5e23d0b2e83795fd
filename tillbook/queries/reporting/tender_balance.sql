SELECT transaction_id, due, tendered, CAST(tendered - due AS DECIMAL(28, 4)) AS difference,
       CASE WHEN l.transaction_id IS NULL THEN 'no_lines' WHEN tendered IS NULL THEN 'no_tenders'
            WHEN due IS NULL THEN 'no_total' WHEN difference > 0.01 THEN 'overpaid'
            WHEN difference < -0.01 THEN 'underpaid' END AS status
FROM (SELECT transaction_id, max(grand_amount) AS due FROM pos_lines GROUP BY ALL) l
FULL JOIN (SELECT transaction_id, CAST(sum(amount) AS DECIMAL(28, 4)) AS tendered
           FROM pos_tenders GROUP BY ALL) USING (transaction_id)
WHERE status IS NOT NULL
