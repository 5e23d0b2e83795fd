SELECT transaction_id, item_line_id, store, p.drawer, seq, line_no, sold_at, trans_type, sku,
       card_code, company_id, branch_id
FROM ${eligible_rows} p
ANTI JOIN sales_ledger l ON upper(l.txn_key) = upper(p.pos_key) AND l.line_no = p.line_no
LEFT JOIN ${resolve_store_map} m
  ON m.drawer = upper(p.drawer) AND m.store_no = p.store_no AND m.duty_type = upper(p.trans_type)
