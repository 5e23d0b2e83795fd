SELECT payment_id, txn_key, card_code, p.business_date, trans_type, tender_id, p.amount
FROM store_payments p
JOIN (SELECT DISTINCT txn_key, card_code, trans_type FROM ${day_lines}) USING (txn_key)
WHERE NOT is_change AND line_type = 'TenderMerch' AND p.business_date IS NOT NULL
