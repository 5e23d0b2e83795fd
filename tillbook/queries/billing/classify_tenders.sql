SELECT p.*, kind AS payment_type, account, coalesce(status, 'unmapped') AS status
FROM (SELECT upper(coalesce(tender_id, '')) AS tender_id, count(*) AS payment_count,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 4)) AS amount
      FROM store_payments WHERE NOT is_change AND line_type = 'TenderMerch' GROUP BY ALL) p
LEFT JOIN ${tender_types} t ON t.id = p.tender_id
