SELECT CASE grouping(company_id, store, day)
            WHEN 0 THEN 'day' WHEN 1 THEN 'store' WHEN 3 THEN 'company' ELSE 'total' END AS level,
       company_id, store, day AS business_date, count(DISTINCT txn_key) AS transactions,
       CAST(coalesce(sum(abs(amount)) FILTER (NOT is_fee AND NOT is_return), 0) AS DECIMAL(28, 4)) AS sold,
       CAST(coalesce(sum(abs(amount)) FILTER (NOT is_fee AND is_return), 0) AS DECIMAL(28, 4)) AS returned,
       CAST(coalesce(sum(amount) FILTER (is_fee), 0) AS DECIMAL(28, 4)) AS fees
FROM (FROM ${ledger_lines} QUALIFY ledger_id = min(ledger_id) OVER (PARTITION BY txn_key, line_no))
GROUP BY ROLLUP (company_id, store, day)
HAVING count(*) > 0
