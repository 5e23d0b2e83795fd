-- The ledger lines that have a day key.
SELECT l.* REPLACE (upper(l.trans_type) AS trans_type), m.card_code, l.day AS business_date, m.branch_id
FROM ${ledger_lines} l
JOIN ${resolve_store_map} m
  ON m.drawer = upper(l.drawer) AND m.store_no = l.store_no AND m.duty_type = upper(l.trans_type)
