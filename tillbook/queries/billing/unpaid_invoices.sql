SELECT invoice_id, card_code, business_date, trans_type, doc_entry, branch_id
FROM daily_invoices WHERE doc_num > 0 AND doc_entry IS NOT NULL AND payment_doc_num IS NULL
