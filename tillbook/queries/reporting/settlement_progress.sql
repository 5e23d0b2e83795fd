WITH loaded AS (
    SELECT card_code, business_date, trans_type, count(*) FILTER (posted) AS posted,
           count(*) FILTER (unposted AND NOT held) AS pending,
           count(*) FILTER (unposted AND held) AS quarantined
    FROM (SELECT *, txn_key IN (SELECT txn_key FROM delivery_errors) AS held FROM ${day_lines})
    GROUP BY ALL)
SELECT card_code, business_date, trans_type, coalesce(posted, 0) AS posted_lines,
       coalesce(pending, 0) AS pending_lines, coalesce(quarantined, 0) AS quarantined_lines,
       CASE WHEN doc_num > 0 AND payment_doc_num IS NOT NULL THEN 'paid'
            WHEN doc_num > 0 THEN 'invoiced'
            WHEN doc_num = -1 THEN 'invoice_failed'
            WHEN quarantined > 0 THEN 'quarantined'
            WHEN pending > 0 THEN 'pending'
            WHEN posted > 0 THEN 'posted' ELSE 'empty' END AS stage
FROM loaded FULL JOIN daily_invoices USING (card_code, business_date, trans_type)
