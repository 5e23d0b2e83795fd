-- The stock recheck on the ledger with the new POS lines.
WITH loaded AS MATERIALIZED ${ledger_after_ingest}
SELECT * FROM (WITH sales_ledger AS (FROM loaded) FROM ${recheck_stock})
