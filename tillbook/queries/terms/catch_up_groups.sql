-- The groups of open documents that no daily run will bill, with their entries in line order.
WITH lines AS MATERIALIZED ${day_lines},
documents AS (
    SELECT doc_kind, doc_entry, min(place) AS place
    FROM (SELECT *, first(line_kind) OVER (PARTITION BY txn_key, doc_entry ORDER BY place) AS doc_kind
          FROM ${ledger_lines} WHERE posted AND doc_entry <> 99999999)
    GROUP BY ALL),
grouped AS (
    SELECT card_code, business_date, trans_type,
           CASE d.doc_kind WHEN 'return' THEN 'credit_note' ELSE 'invoice' END AS doc_kind,
           CASE WHEN (card_code, business_date, trans_type) IN
                     (SELECT (card_code, business_date, trans_type) FROM daily_invoices WHERE doc_num > 0)
                THEN 'day_invoiced' WHEN business_date < DATE '2025-03-01' THEN 'too_old' END AS reason,
           count(*) AS document_count, sum(open_lines) AS base_lines,
           coalesce(sum(list_sum([e.LineTotal FOR e IN expenses])), 0) AS expense_total,
           list(d.doc_entry ORDER BY place) AS entries
    FROM documents d JOIN ${document_bodies} USING (doc_kind, doc_entry) JOIN lines USING (place)
    WHERE open_lines > 0
    GROUP BY ALL)
SELECT *, CASE
    WHEN EXISTS (FROM ${replies} r
                 WHERE succeeded AND r.doc_kind = g.doc_kind AND r.card_code = g.card_code
                   AND r.business_date = g.business_date AND r.trans_type = g.trans_type) THEN 'accepted'
    WHEN EXISTS (FROM lines l
                 WHERE unposted AND l.card_code = g.card_code AND l.business_date = g.business_date
                   AND l.trans_type = g.trans_type) THEN 'pending_lines'
    WHEN EXISTS (FROM lines l JOIN delivery_errors USING (txn_key, line_no)
                 WHERE l.card_code = g.card_code AND l.business_date = g.business_date) THEN 'open_errors'
    ELSE 'ready' END AS status
FROM grouped g
WHERE reason IS NOT NULL
