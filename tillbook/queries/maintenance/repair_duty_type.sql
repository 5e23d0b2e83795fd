SELECT ledger_id, l.duty_type AS old_duty_type,
       CASE WHEN lowest = highest THEN lowest ELSE l.duty_type END AS duty_type,
       CASE WHEN lowest IS NULL THEN 'no_match' WHEN lowest <> highest THEN 'ambiguous'
            WHEN lowest = l.duty_type THEN 'confirmed' ELSE 'corrected' END AS status
FROM sales_ledger l JOIN ${pos_duties} USING (ledger_id)
