WITH booked AS (
    SELECT doc_kind, doc_entry, count(*) FILTER (NOT is_fee) AS ledger_lines,
           CAST(round_even(abs(arg_min(coalesce(sales_tax, 0), place)), 2) AS DECIMAL(18, 2)) AS ledger_tax
    FROM (SELECT *, first(line_kind) OVER (PARTITION BY txn_key, doc_entry ORDER BY place) AS doc_kind
          FROM ${ledger_lines} WHERE posted AND doc_entry <> 99999999)
    GROUP BY ALL),
held AS (
    SELECT doc_kind, doc_entry, doc_num, len(lines) AS erp_lines,
           CAST(CASE WHEN lines IS NOT NULL
                     THEN coalesce(list_sum([e.LineTotal FOR e IN expenses IF e.ExpenseCode = 1]), 0)
                END AS DECIMAL(28, 4)) AS erp_tax
    FROM ${document_bodies})
SELECT doc_kind, doc_entry, ledger_lines, ledger_tax, erp_lines, erp_tax,
       CASE WHEN ledger_lines IS NULL THEN 'erp_only' WHEN doc_num IS NULL THEN 'ledger_only'
            WHEN erp_lines IS NULL THEN 'unreadable' WHEN ledger_lines <> erp_lines THEN 'lines_differ'
            WHEN ledger_tax <> erp_tax THEN 'tax_differs' ELSE 'agreed' END AS status
FROM booked FULL JOIN held USING (doc_kind, doc_entry)
