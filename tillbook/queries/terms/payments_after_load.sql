-- The payments with the window's new tenders appended.
SELECT * FROM store_payments
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(payment_id), 0) FROM store_payments) + row_number() OVER () AS payment_id
FROM ${load_payments}
