SELECT txn_key, count(*) AS payment_count,
       CAST(coalesce(sum(amount) FILTER (NOT is_change AND line_type = 'TenderMerch'), 0) AS DECIMAL(28, 4))
           AS merchandise,
       CAST(coalesce(sum(amount) FILTER (is_change), 0) AS DECIMAL(28, 4)) AS change_given
FROM ${load_payments} GROUP BY ALL
