WITH sales_ledger AS (
    SELECT *, NULL::BIGINT AS doc_entry, NULL::VARCHAR AS duty_type, NULL::DECIMAL(18, 4) AS sales_tax
    FROM legacy_ledger)
SELECT ledger_id, store || drawer || seq AS txn_key, line_no, d.duty_type, s.sales_tax,
       coalesce(t.ticket_no, l.ticket_no) AS ticket_no, e.doc_entry
FROM sales_ledger l
LEFT JOIN ${backfill_duty_type} d USING (ledger_id)
LEFT JOIN ${backfill_sales_tax} s USING (ledger_id)
LEFT JOIN ${backfill_ticket_no} t USING (ledger_id)
LEFT JOIN ${backfill_doc_entry} e USING (ledger_id)
