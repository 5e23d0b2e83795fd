SELECT *, CAST(sum(amount) OVER (PARTITION BY card_code, business_date, trans_type) AS DECIMAL(28, 4))
              AS day_total
FROM (SELECT card_code, business_date, trans_type, upper(coalesce(tender_id, '')) AS tender_id,
             count(*) AS payment_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 4)) AS amount
      FROM ${payments_for_invoice} GROUP BY ALL)
