WITH drawn AS (
    SELECT *, count(*) OVER (PARTITION BY store, doc_kind) AS stratum_size
    FROM (SELECT txn_key, arg_min(store, place) AS store, arg_min(line_kind, place) AS doc_kind,
                 CAST(sum(amount) AS DECIMAL(28, 4)) AS amount
          FROM ${ledger_lines} WHERE posted GROUP BY txn_key)
    QUALIFY row_number() OVER (PARTITION BY store, doc_kind ORDER BY sha256(txn_key)) <= 20)
SELECT *, stratum_size / count(*) OVER (PARTITION BY store, doc_kind) AS weight FROM drawn
