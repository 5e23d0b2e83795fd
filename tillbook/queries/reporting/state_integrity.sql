WITH lines AS MATERIALIZED ${ledger_lines},
broken(rule, txn_key) AS (
    SELECT 'half_posted', txn_key FROM lines
    WHERE unposted AND txn_key IN (SELECT txn_key FROM lines WHERE posted)
    UNION ALL
    SELECT 'missing_entry', txn_key FROM lines WHERE posted AND doc_entry IS NULL
    UNION ALL
    SELECT 'repeated_line', txn_key FROM lines QUALIFY row_number() OVER (PARTITION BY txn_key, line_no) > 1
    UNION ALL
    SELECT 'orphan_error', txn_key FROM delivery_errors ANTI JOIN lines USING (txn_key, line_no)
    UNION ALL
    SELECT 'stale_error', txn_key FROM delivery_errors
    SEMI JOIN (SELECT txn_key, line_no FROM lines GROUP BY ALL HAVING bool_and(posted))
      USING (txn_key, line_no)
    UNION ALL
    SELECT 'orphan_payment', txn_key FROM store_payments ANTI JOIN lines USING (txn_key))
SELECT rule, txn_key, count(*) AS row_count FROM broken GROUP BY ALL
