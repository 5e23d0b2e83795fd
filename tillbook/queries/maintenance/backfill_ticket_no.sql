WITH tickets AS (
    SELECT upper(drawer) AS drawer, seq, min(site || drawer || ticket) AS lowest,
           count(DISTINCT upper(site || drawer || ticket)) AS spellings
    FROM pos_lines GROUP BY ALL)
SELECT ledger_id, CASE WHEN spellings = 1 THEN lowest ELSE ticket_no END AS ticket_no,
       CASE WHEN spellings = 1 THEN 'filled' WHEN spellings > 1 THEN 'ambiguous' ELSE 'no_match' END
           AS status
FROM sales_ledger l
LEFT JOIN tickets t ON t.seq = l.seq AND t.drawer = upper(trim(l.drawer, E' \t\r\n'))
WHERE coalesce(ticket_no, '') = ''
