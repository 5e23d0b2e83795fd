SELECT DISTINCT
       pos_key AS txn_key, line_no, m.company_id, is_refund AS is_return, store, p.drawer, seq, sold_at,
       sku, qty, list_price, amount, trans_type, duty AS duty_type, ticket_tax AS sales_tax,
       site || p.drawer || ticket AS ticket_no,
       CASE WHEN is_refund THEN coalesce(return_ticket, '-1') ELSE '-1' END AS return_ticket,
       CASE WHEN is_refund THEN coalesce(return_drawer, '0') ELSE '0' END AS return_drawer
FROM ${pos_rows} p
JOIN ${classify_pos_lines} c USING (transaction_id, item_line_id)
JOIN ${resolve_store_map} m
  ON m.drawer = upper(p.drawer) AND m.store_no = p.store_no AND m.duty_type = upper(p.trans_type)
WHERE disposition = 'new'
