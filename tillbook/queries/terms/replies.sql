-- The distinct replies that belong to a request.
SELECT r.*, p.succeeded, p.doc_entry, p.doc_num, p.error,
       CASE WHEN r.doc_kind IN ('delivery', 'return') THEN 'document' ELSE r.doc_kind END AS request_kind,
       CASE WHEN r.doc_kind IN ('delivery', 'return') THEN txn_key
            WHEN r.doc_kind IN ('invoice', 'credit_note', 'payment')
            THEN card_code || '|' || business_date || '|' || trans_type END AS request_key
FROM (SELECT DISTINCT * FROM erp_responses) r
JOIN ${parse_post_results} p USING (response_id)
WHERE request_key IS NOT NULL
