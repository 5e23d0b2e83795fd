-- Each pending transaction's outcome and, if it is ready, its document's totals.
WITH totals AS (
    SELECT txn_key, count(*) FILTER (NOT is_fee) AS line_count,
           CAST(sum(abs(amount)) FILTER (NOT is_fee) AS DECIMAL(28, 4)) AS goods_total,
           CAST(round_even(abs(arg_min(sales_tax, place)), 2) AS DECIMAL(18, 2)) AS sales_tax,
           CAST(round_even(abs(coalesce(sum(amount) FILTER (is_fee), 0)), 2) AS DECIMAL(18, 2)) AS fee
    FROM ${pending} GROUP BY txn_key)
SELECT o.txn_key, doc_kind, card_code, business_date, outcome, line_count, goods_total, sales_tax, fee
FROM ${transaction_outcomes} o LEFT JOIN totals t ON t.txn_key = o.txn_key AND outcome = 'ready'
