SELECT card_code, business_date, trans_type, doc_kind, coalesce(a.attempts, 0) AS attempts,
       CASE WHEN succeeded AND doc_kind = 'credit_note' THEN 'done'
            WHEN succeeded AND paid THEN 'record_paid'
            WHEN succeeded THEN 'record_unpaid'
            WHEN status <> 'clear' THEN 'wait'
            WHEN a.attempts > 0 THEN 'retry'
            ELSE 'send' END AS action,
       doc_num
FROM ${invoice_gates}
LEFT JOIN ${answers} a USING (card_code, business_date, trans_type, doc_kind)
LEFT JOIN (SELECT card_code, business_date, trans_type, succeeded AS paid
           FROM ${answers} WHERE request_kind = 'payment') USING (card_code, business_date, trans_type)
