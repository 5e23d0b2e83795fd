WITH standing AS (
    FROM ${ledger_lines} WHERE posted QUALIFY place = min(place) OVER (PARTITION BY txn_key, doc_num)),
documents AS (
    FROM ${document_bodies} QUALIFY doc_entry = min(doc_entry) OVER (PARTITION BY doc_kind, doc_num)),
invoiced AS (
    SELECT DISTINCT card_code, business_date, trans_type FROM daily_invoices WHERE doc_num > 0)
SELECT s.txn_key, s.doc_num, d.doc_kind, s.day AS business_date, open_lines,
       CASE WHEN s.doc_entry IS NULL THEN 'no_entry'
            WHEN s.doc_entry = 99999999 THEN 'barred'
            WHEN k.card_code IS NULL THEN 'no_day_key'
            WHEN i.card_code IS NOT NULL THEN 'day_invoiced'
            WHEN s.day < DATE '2025-03-01' THEN 'too_old' END AS reason
FROM standing s
JOIN documents d ON d.doc_kind = s.line_kind AND d.doc_num = s.doc_num
LEFT JOIN ${day_lines} k USING (ledger_id)
LEFT JOIN invoiced i
  ON i.card_code = k.card_code AND i.business_date = k.business_date AND i.trans_type = k.trans_type
WHERE open_lines > 0 AND reason IS NOT NULL
