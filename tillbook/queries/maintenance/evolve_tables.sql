SELECT source, ledger_id, txn_key, line_no, sold_at, amount, doc_num, ticket_no, doc_entry, duty_type,
       sales_tax
FROM (SELECT 'sales_ledger' AS source, * FROM sales_ledger
      UNION ALL BY NAME
      SELECT 'legacy_ledger' AS source, * FROM legacy_ledger)
