-- Posted lines of the invoicing window whose day has no posted invoice.
SELECT l.*, CASE WHEN is_return THEN 'credit_note' ELSE 'invoice' END AS doc_kind
FROM ${day_lines} l
ANTI JOIN (FROM daily_invoices WHERE doc_num > 0) i USING (card_code, business_date, trans_type)
WHERE posted AND l.doc_entry <> 99999999 AND day BETWEEN DATE '2025-03-01' AND DATE '2025-03-30'
