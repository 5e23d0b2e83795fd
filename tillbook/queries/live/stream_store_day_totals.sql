SELECT store, day AS business_date, upper(trans_type) AS trans_type, count(*) AS line_count,
       CAST(coalesce(sum(abs(amount)) FILTER (NOT is_refund), 0) AS DECIMAL(28, 4)) AS sold,
       CAST(coalesce(sum(abs(amount)) FILTER (is_refund), 0) AS DECIMAL(28, 4)) AS returned,
       max(sold_at) AS last_sold_at
FROM (SELECT DISTINCT * FROM ${eligible_rows}) GROUP BY ALL
