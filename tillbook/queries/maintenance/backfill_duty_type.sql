SELECT ledger_id,
       CASE WHEN lowest IS NULL THEN coalesce(trans_type, 'DF') WHEN lowest = highest THEN lowest END
           AS duty_type,
       CASE WHEN lowest IS NULL THEN 'fallback' WHEN lowest = highest THEN 'matched' ELSE 'ambiguous' END
           AS status
FROM sales_ledger l JOIN ${pos_duties} USING (ledger_id)
WHERE l.duty_type IS NULL
