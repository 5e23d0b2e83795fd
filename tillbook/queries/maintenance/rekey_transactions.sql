WITH lines AS (SELECT txn_key AS old_key, store || drawer || seq AS new_key FROM sales_ledger),
renames AS (SELECT old_key, min(new_key) AS new_key FROM lines GROUP BY ALL),
changed AS (
    SELECT 'sales_ledger' AS table_name, old_key, new_key FROM lines
    UNION ALL
    SELECT 'delivery_errors', old_key, new_key FROM delivery_errors JOIN renames ON old_key = txn_key
    UNION ALL
    SELECT 'store_payments', old_key, new_key FROM store_payments JOIN renames ON old_key = txn_key)
SELECT *, new_key IN (SELECT new_key FROM lines GROUP BY ALL HAVING count(DISTINCT old_key) > 1) AS merged
FROM (SELECT *, count(*) AS row_count FROM changed WHERE old_key <> new_key GROUP BY ALL)
