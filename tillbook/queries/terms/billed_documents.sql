-- The base documents of the clear groups all of whose documents have an open line.
SELECT g.*, d.lines, d.expenses
FROM (SELECT card_code, business_date, trans_type, doc_kind, line_kind, doc_entry, min(place) AS place
      FROM ${billable_lines} GROUP BY ALL) g
SEMI JOIN (FROM ${invoice_gates} WHERE status = 'clear') c
  USING (card_code, business_date, trans_type, doc_kind)
LEFT JOIN ${document_bodies} d ON d.doc_kind = g.line_kind AND d.doc_entry = g.doc_entry
QUALIFY min(coalesce(d.open_lines, 0))
    OVER (PARTITION BY card_code, business_date, trans_type, g.doc_kind) > 0
