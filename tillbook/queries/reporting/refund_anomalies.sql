WITH days AS (
    SELECT store, day AS business_date, count(DISTINCT transaction_id) AS tickets,
           count(DISTINCT transaction_id) FILTER (is_refund) AS refunds
    FROM ${eligible_rows} GROUP BY ALL),
rated AS (
    SELECT *, (SELECT (coalesce(sum(o.refunds), 0) + 1) / (coalesce(sum(o.tickets), 0) + 2)
               FROM days o WHERE o.store = d.store AND o.business_date <> d.business_date) AS expected_rate
    FROM days d)
SELECT *, (refunds - tickets * expected_rate) / sqrt(tickets * expected_rate * (1 - expected_rate)) AS score,
       score > 4 AND refunds >= 3 AS flagged
FROM rated
