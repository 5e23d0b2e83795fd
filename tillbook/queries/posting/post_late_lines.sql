WITH recorded AS MATERIALIZED (
    SELECT l.* REPLACE (coalesce(r.doc_num, l.doc_num) AS doc_num), g.ledger_id IS NULL AS appended
    FROM ${ledger_after_ingest} l
    LEFT JOIN ${record_document_results} r ON r.ledger_id = l.ledger_id
    LEFT JOIN sales_ledger g ON g.ledger_id = l.ledger_id),
next_errors AS MATERIALIZED ${upsert_errors},
late AS (
    SELECT txn_key, count(*) FILTER (appended) AS late_lines, max(doc_num) AS earlier_doc_num
    FROM recorded GROUP BY txn_key HAVING late_lines > 0 AND earlier_doc_num > 0),
judged AS MATERIALIZED (
    SELECT * FROM (
        WITH sales_ledger AS (FROM recorded), delivery_errors AS (FROM next_errors)
        FROM ${document_totals})),
first_replies AS MATERIALIZED (
    SELECT *, reply_id AS response_id FROM erp_next_replies
    WHERE doc_kind IN ('delivery', 'return') AND attempt = 1
    QUALIFY reply_id = min(reply_id) OVER (PARTITION BY txn_key)),
stamps AS (
    SELECT txn_key, coalesce(doc_num, -1) AS doc_num
    FROM first_replies
    JOIN (WITH erp_responses AS (FROM first_replies) FROM ${parse_post_results}) USING (response_id))
SELECT late.*, coalesce(outcome, 'quarantined') AS outcome,
       CASE WHEN j.outcome = 'ready' THEN doc_kind END AS doc_kind,
       line_count, goods_total, sales_tax, fee, doc_num
FROM late
LEFT JOIN judged j ON j.txn_key = late.txn_key
LEFT JOIN stamps s ON s.txn_key = late.txn_key AND j.outcome = 'ready'
