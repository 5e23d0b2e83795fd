SELECT invoice_id,
       CASE kind WHEN 'CASH' THEN 'cash' WHEN 'CREDITCARD' THEN 'card' ELSE 'check' END AS means,
       CASE kind WHEN 'CASH' THEN 'CASH' WHEN 'CREDITCARD' THEN card::VARCHAR ELSE id END AS entry_key,
       arg_max(CASE kind WHEN 'CREDITCARD' THEN card::VARCHAR ELSE account END, id) AS account,
       CAST(sum(amount) AS DECIMAL(28, 4)) AS amount
FROM ${settle_unpaid} i
JOIN ${tender_totals} p USING (card_code, business_date, trans_type)
JOIN ${tender_types} t ON t.id = p.tender_id
WHERE i.status = 'ready'
GROUP BY ALL
