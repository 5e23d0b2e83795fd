SELECT txn_key, error_rows, released,
       (SELECT count(*) FROM sales_ledger l
        WHERE released AND l.txn_key = e.txn_key AND coalesce(doc_num, -1) = -1) AS freed_lines
FROM (SELECT txn_key, count(*) AS error_rows, bool_or(contains(message, '[ERP Error]')) AS released
      FROM delivery_errors GROUP BY ALL) e
