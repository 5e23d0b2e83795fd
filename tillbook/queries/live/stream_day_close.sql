SELECT card_code, business_date, trans_type, count(*) AS awaited, count(accepted_at) AS accepted,
       awaited = accepted AS complete, CASE WHEN complete THEN max(accepted_at) END AS closed_at
FROM (SELECT DISTINCT card_code, business_date, trans_type, txn_key
      FROM ${day_lines} WHERE unposted AND NOT is_fee)
LEFT JOIN (SELECT txn_key, received_at AS accepted_at
           FROM ${answers} WHERE request_kind = 'document' AND succeeded) USING (txn_key)
GROUP BY card_code, business_date, trans_type
