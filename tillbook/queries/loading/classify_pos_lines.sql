WITH judged AS (
    SELECT p.*, coalesce(ineligible, CASE
        WHEN EXISTS (FROM sales_ledger l
                     WHERE upper(l.txn_key) = upper(p.pos_key) AND l.line_no = p.line_no) THEN 'duplicate'
        WHEN is_excluded THEN 'excluded'
        WHEN m.card_code IS NULL THEN 'unmapped' END) AS reason
    FROM (SELECT *, count(*) AS copies FROM ${pos_rows} GROUP BY ALL) p
    LEFT JOIN ${resolve_store_map} m
      ON m.drawer = upper(p.drawer) AND m.store_no = p.store_no AND m.duty_type = upper(p.trans_type))
SELECT transaction_id, item_line_id, copies,
       coalesce(reason, CASE WHEN row_number() OVER uploads = 1 THEN 'new' ELSE 'repeat' END) AS disposition
FROM judged
WINDOW uploads AS (
    PARTITION BY reason, upper(pos_key), line_no ORDER BY sold_at, transaction_id, item_line_id)
