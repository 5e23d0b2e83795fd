SELECT card_code, business_date, trans_type, doc_kind, arg_min(company_no, place) AS company_id,
       arg_min(branch_id, place) AS branch_id, count(*) AS line_count,
       count(DISTINCT doc_entry) AS document_count, CAST(sum(amount) AS DECIMAL(28, 4)) AS amount
FROM ${billable_lines} GROUP BY ALL
