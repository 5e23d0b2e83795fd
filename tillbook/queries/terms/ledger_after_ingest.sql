-- The ledger with the new POS lines appended.
SELECT * FROM sales_ledger
UNION ALL BY NAME
SELECT *, (SELECT coalesce(max(ledger_id), 0) FROM sales_ledger)
          + row_number() OVER (ORDER BY txn_key, line_no) AS ledger_id
FROM ${ingest_pos_lines}
