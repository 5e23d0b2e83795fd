WITH tickets AS (
    SELECT upper(rtrim(drawer, ' ')) AS drawer, seq, min(ticket_tax) AS tax,
           count(DISTINCT ticket_tax) AS taxes
    FROM ${pos_rows} GROUP BY ALL)
SELECT ledger_id,
       CAST(CASE WHEN taxes IS NULL THEN 0 WHEN taxes = 1 THEN tax END AS DECIMAL(18, 4)) AS sales_tax,
       CASE WHEN taxes = 1 THEN 'matched' WHEN taxes > 1 THEN 'ambiguous' ELSE 'fallback' END AS status
FROM sales_ledger l
LEFT JOIN tickets t ON t.seq = l.seq AND t.drawer = upper(rtrim(l.drawer, ' '))
WHERE l.sales_tax IS NULL
