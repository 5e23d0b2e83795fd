-- Each posted document's lines and expenses; null where they can't be read.
SELECT doc_kind, doc_entry, doc_num,
       parsed.DocumentLines AS lines, parsed.DocumentAdditionalExpenses AS expenses,
       len(list_filter(lines, lambda x: x.LineStatus IS DISTINCT FROM 'bost_Close')) AS open_lines
FROM (
    SELECT *, from_json(CASE WHEN json_valid(body) THEN body END, '{
        "DocumentLines": [{"LineNum": "INTEGER", "ItemCode": "VARCHAR", "LineStatus": "VARCHAR"}],
        "DocumentAdditionalExpenses": [{
            "ExpenseCode": "INTEGER", "LineTotal": "DECIMAL(18,4)", "TaxCode": "VARCHAR",
            "DistMethod": "VARCHAR", "Billable": "VARCHAR", "VatGroup": "VARCHAR"}]}') AS parsed
    FROM erp_documents)
