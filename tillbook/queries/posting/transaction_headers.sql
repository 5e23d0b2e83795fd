SELECT txn_key, line_kind AS doc_kind, store, p.drawer, day AS business_date, trans_type, ticket_no,
       sales_tax, m.card_code, m.branch_id, count(*) OVER txn AS line_count,
       count(DISTINCT is_return) OVER txn = 2 AS is_mixed
FROM ${pending} p
LEFT JOIN ${resolve_store_map} m
  ON m.drawer = upper(p.drawer) AND m.store_no = p.store_no AND m.duty_type = upper(p.trans_type)
WINDOW txn AS (PARTITION BY txn_key)
QUALIFY place = min(place) OVER txn
