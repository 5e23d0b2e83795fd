-- The takings of each day key that has any, and whether they make a payment.
SELECT card_code, business_date, trans_type, count(*) AS tender_count,
       coalesce(sum(amount), 0) AS total,
       CASE WHEN NOT EXISTS (FROM tender_map) THEN 'no_tender_map'
            WHEN total <= 0 THEN 'not_positive'
            WHEN bool_or(t.status IS DISTINCT FROM 'valid') THEN 'invalid_tender'
            ELSE 'ready' END AS status
FROM ${payments_for_invoice} p
LEFT JOIN ${tender_types} t ON t.id = upper(coalesce(p.tender_id, ''))
GROUP BY card_code, business_date, trans_type
