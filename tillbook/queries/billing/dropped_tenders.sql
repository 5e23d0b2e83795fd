SELECT * FROM (
    SELECT transaction_id, seq, tender_id, amount, drawer, business_date, txn_key,
           CASE WHEN seq IS NULL THEN 'no_pos_lines'
                WHEN txn_key IS NULL THEN 'no_ledger_match'
                WHEN EXISTS (FROM store_payments p WHERE upper(p.txn_key) = upper(t.txn_key))
                 AND NOT EXISTS (
                    FROM store_payments p
                    WHERE upper(p.txn_key) = upper(t.txn_key) AND p.amount = t.amount
                      AND coalesce(p.tender_id, '') = coalesce(t.tender_id, '')) THEN 'missed' END AS reason
    FROM ${tender_pairs} t)
WHERE reason IS NOT NULL
