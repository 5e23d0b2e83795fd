WITH tickets AS (
    SELECT store, upper(drawer) AS drawer, seq, sold_at::DATE AS day
    FROM pos_lines WHERE trim(store, E' \t\r\n') <> ''),
keyed AS (
    SELECT 'txn_key' AS key_kind, upper(store || drawer || seq) AS key_value, store, drawer, seq FROM tickets
    UNION SELECT 'backfill_key', drawer || '|' || seq, store, drawer, seq FROM tickets
    UNION SELECT 'tender_key', drawer || '|' || day || '|' || seq, store, drawer, seq FROM tickets)
SELECT key_kind, key_value, count(*) AS tickets, string_agg(DISTINCT store, ',' ORDER BY store) AS stores
FROM keyed GROUP BY ALL HAVING count(*) > 1
