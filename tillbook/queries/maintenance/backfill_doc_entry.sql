SELECT ledger_id, doc_num, doc_kind, coalesce(d.doc_entry, l.doc_entry) AS doc_entry,
       CASE WHEN d.doc_entry IS NULL THEN 'not_found' ELSE 'updated' END AS status
FROM sales_ledger l
JOIN (SELECT doc_num, CASE WHEN bool_or(is_return) THEN 'return' ELSE 'delivery' END AS doc_kind
      FROM sales_ledger WHERE doc_num > 0 AND doc_entry IS NULL GROUP BY doc_num) USING (doc_num)
LEFT JOIN ${doc_entry_index} d USING (doc_kind, doc_num)
