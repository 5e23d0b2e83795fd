WITH lines AS MATERIALIZED (SELECT *, upper(trim(sku, E' \t\r\n')) AS article FROM ${ledger_lines}),
anchors AS (FROM lines WHERE posted QUALIFY place = min(place) OVER (PARTITION BY txn_key)),
documents AS (
    SELECT a.txn_key, a.doc_num, a.doc_entry, d.lines AS held, d.expenses
    FROM anchors a
    LEFT JOIN ${doc_entry_index} i ON i.doc_kind = a.line_kind AND i.doc_num = a.doc_num
    LEFT JOIN ${document_bodies} d
      ON d.doc_kind = a.line_kind AND d.doc_entry = coalesce(nullif(a.doc_entry, 99999999), i.doc_entry)),
judged AS (
    SELECT l.*, d.doc_num AS anchor_num, d.doc_entry AS anchor_entry,
           row_number() OVER (PARTITION BY txn_key, article ORDER BY unposted, place) AS turn,
           CASE WHEN coalesce(len(held), 0) = 0 THEN 'review'
                WHEN is_fee THEN if(list_contains([e.ExpenseCode FOR e IN expenses], 2), 'stamp', 'leave')
                WHEN turn <= len([x FOR x IN held IF upper(trim(x.ItemCode, E' \t\r\n')) = article]) THEN 'stamp'
                ELSE 'leave' END AS action
    FROM lines l JOIN documents d USING (txn_key)
    WHERE unposted OR l.doc_num = d.doc_num)
SELECT ledger_id, txn_key, line_no, action,
       if(action = 'stamp', anchor_num, doc_num) AS doc_num,
       if(action = 'stamp', anchor_entry, doc_entry) AS doc_entry
FROM judged
WHERE unposted
