WITH known AS (
    SELECT DISTINCT store, upper(trim(drawer, E' \t\r\n')) AS drawer, seq
    FROM (SELECT store, drawer, seq FROM pos_lines UNION ALL SELECT store, drawer, seq FROM sales_ledger)
    WHERE trim(store, E' \t\r\n') <> '')
SELECT store, drawer, seq + 1 AS gap_start, next_seq - 1 AS gap_end, next_seq - seq - 1 AS missing
FROM (SELECT *, lead(seq) OVER (PARTITION BY store, drawer ORDER BY seq) AS next_seq FROM known)
WHERE missing > 0
