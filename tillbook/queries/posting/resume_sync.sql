SELECT t.txn_key, unposted_lines, coalesce(attempts, 0) AS attempts,
       CASE WHEN succeeded THEN 'record'
            WHEN t.txn_key IN (SELECT txn_key FROM delivery_errors) THEN 'hold'
            WHEN NOT succeeded THEN 'quarantine'
            WHEN any_posted THEN 'review'
            ELSE 'send' END AS action,
       doc_num, doc_entry
FROM (SELECT txn_key, count(*) FILTER (unposted) AS unposted_lines, bool_or(posted) AS any_posted
      FROM ${ledger_lines} GROUP BY ALL) t
LEFT JOIN ${answers} a ON a.request_kind = 'document' AND a.txn_key = t.txn_key
WHERE unposted_lines > 0
