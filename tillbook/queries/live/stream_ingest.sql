SELECT pos_key AS txn_key, line_no, m.company_id, is_refund AS is_return, sold_at, sku, qty, amount,
       duty AS duty_type, ticket_tax AS sales_tax
FROM ${eligible_rows} p
ANTI JOIN sales_ledger l ON upper(l.txn_key) = upper(p.pos_key) AND l.line_no = p.line_no
JOIN ${resolve_store_map} m
  ON m.drawer = upper(p.drawer) AND m.store_no = p.store_no AND m.duty_type = upper(p.trans_type)
WHERE NOT is_excluded
QUALIFY row_number() OVER (PARTITION BY upper(pos_key), line_no ORDER BY transaction_id, item_line_id) = 1
