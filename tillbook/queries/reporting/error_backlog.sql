SELECT store,
       CASE WHEN starts_with(message, '[Sin Mapeo]') THEN 'unmapped'
            WHEN starts_with(message, '[Insufficient Inventory]') THEN 'no_stock'
            WHEN starts_with(message, '[ERP Error]') THEN 'rejected' ELSE 'other' END AS error_class,
       CASE WHEN DATE '2025-03-31' - sold_at::DATE <= 7 THEN 'fresh'
            WHEN DATE '2025-03-31' - sold_at::DATE <= 30 THEN 'aging' ELSE 'expired' END AS age_band,
       count(*) AS error_rows, count(DISTINCT txn_key) AS transactions,
       CAST(sum(abs(amount)) AS DECIMAL(28, 4)) AS amount, min(created_at) AS oldest_error
FROM delivery_errors GROUP BY ALL
