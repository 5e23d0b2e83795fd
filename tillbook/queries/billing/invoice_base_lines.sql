SELECT card_code, business_date, trans_type, doc_kind,
       CAST(row_number() OVER (
           PARTITION BY card_code, business_date, trans_type, doc_kind ORDER BY place, line_place
       ) - 1 AS INTEGER) AS position,
       CASE WHEN doc_kind = 'invoice' THEN 15 ELSE 16 END AS base_type,
       doc_entry AS base_entry, coalesce(line.LineNum, 0) AS base_line
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_place FROM ${billed_documents})
WHERE line.LineStatus IS DISTINCT FROM 'bost_Close'
