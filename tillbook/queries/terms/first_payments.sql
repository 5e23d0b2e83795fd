-- The invoice groups that the ERP has accepted, and whether each can be paid.
WITH enlarged AS MATERIALIZED ${payments_after_load},
paid AS (SELECT * FROM (WITH store_payments AS (FROM enlarged) FROM ${day_payments})),
accepted AS MATERIALIZED (
    SELECT card_code, business_date, trans_type, doc_kind, doc_num, doc_entry
    FROM ${answers} WHERE succeeded),
settled AS (
    SELECT card_code, business_date, trans_type, true AS settled FROM accepted WHERE doc_kind = 'payment'
    UNION
    SELECT card_code, business_date, trans_type, true FROM daily_invoices WHERE payment_doc_num IS NOT NULL)
SELECT card_code, business_date, trans_type, doc_num, doc_entry,
       CASE WHEN branch_id > 0 THEN branch_id END AS branch_id,
       coalesce(tender_count, 0) AS tender_count, CAST(coalesce(total, 0) AS DECIMAL(28, 4)) AS total,
       CASE WHEN settled THEN 'already_paid' ELSE coalesce(status, 'no_tenders') END AS status
FROM (FROM ${invoice_groups} WHERE doc_kind = 'invoice')
JOIN accepted USING (card_code, business_date, trans_type, doc_kind)
LEFT JOIN paid USING (card_code, business_date, trans_type)
LEFT JOIN settled USING (card_code, business_date, trans_type)
