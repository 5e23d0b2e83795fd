SELECT CAST(row_number() OVER (ORDER BY sold_at, transaction_id, line_no, item_line_id) AS INTEGER)
           AS position,
       transaction_id, item_line_id, line_no, sold_at, store, sku, amount
FROM ${eligible_rows}
QUALIFY position <= 500
