SELECT card_code, count(*) AS unpaid, count(*) FILTER (age <= 14) AS up_to_14,
       count(*) FILTER (age BETWEEN 15 AND 30) AS from_15_to_30, count(*) FILTER (age > 30) AS over_30,
       min(business_date) AS oldest_date, count(*) FILTER (branch_id <= 0) AS without_branch
FROM (SELECT *, DATE '2025-03-31' - business_date AS age FROM ${unpaid_invoices}) GROUP BY ALL
