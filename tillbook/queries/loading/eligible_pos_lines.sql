SELECT transaction_id, item_line_id, store, drawer, seq, line_no, sold_at, trans_type, sku, qty, amount,
       duty AS duty_type, is_excluded
FROM ${eligible_rows}
