SELECT upper(duty_type) AS duty_type, upper(trans_type) AS trans_type, count(*) AS line_count
FROM sales_ledger GROUP BY ALL
