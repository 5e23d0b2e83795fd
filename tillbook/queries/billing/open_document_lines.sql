SELECT doc_kind, doc_entry, CAST(place - 1 AS INTEGER) AS position, coalesce(line.LineNum, 0) AS line_num,
       line.ItemCode AS item_code,
       CAST(coalesce(list_sum(list_transform(expenses, lambda e: e.LineTotal)), 0) AS DECIMAL(28, 4))
           AS expense_total
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM ${document_bodies})
WHERE line.LineStatus IS DISTINCT FROM 'bost_Close'
