SELECT txn_key, line_count,
       CAST(sum(line_count) OVER (ORDER BY oldest, txn_key) - line_count AS BIGINT) AS lines_before,
       1 + lines_before // 500 AS batch_no
FROM (SELECT txn_key, count(*) AS line_count, min(sold_at) AS oldest FROM ${pending} GROUP BY ALL)
