SELECT txn_key, doc_kind, business_date, card_code,
       CASE WHEN card_code IS NULL THEN 'header_unmapped'
            WHEN rules IS NULL THEN 'fee_only'
            WHEN list_contains(rules, 'unmapped') THEN 'item_unmapped'
            WHEN list_contains(rules, 'no_stock') THEN 'no_stock'
            ELSE 'ready' END AS outcome
FROM ${transaction_headers}
LEFT JOIN (SELECT txn_key, list(rule) AS rules FROM ${allocate_warehouses} GROUP BY ALL) USING (txn_key)
