WITH lines AS MATERIALIZED ${day_lines}
SELECT *, CASE WHEN unposted_lines > 0 THEN 'pending_lines' WHEN open_errors > 0 THEN 'open_errors'
               ELSE 'clear' END AS status
FROM (
    SELECT card_code, business_date, trans_type, doc_kind,
           (SELECT count(*) FROM lines l
            WHERE unposted AND l.card_code = g.card_code AND l.business_date = g.business_date
              AND l.trans_type = g.trans_type) AS unposted_lines,
           (SELECT count(DISTINCT (txn_key, line_no))
            FROM lines l JOIN delivery_errors USING (txn_key, line_no)
            WHERE l.card_code = g.card_code AND l.business_date = g.business_date) AS open_errors
    FROM ${invoice_groups} g)
