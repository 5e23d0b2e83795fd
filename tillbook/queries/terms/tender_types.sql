-- The tender map by upper-cased id, with whether each row can be booked.
SELECT upper(tender_id) AS id, upper(payment_type) AS kind, account,
       CASE WHEN regexp_full_match(trim(account, E' \t\r\n'), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(account, E' \t\r\n') AS INTEGER) END AS card,
       CASE WHEN kind NOT IN ('CASH', 'CREDITCARD', 'CHECK', 'TRANSFER') THEN 'unknown_type'
            WHEN trim(account, E' \t\r\n') = '' OR (kind = 'CREDITCARD' AND card IS NULL) THEN 'bad_account'
            ELSE 'valid' END AS status
FROM tender_map
QUALIFY row_number() OVER (PARTITION BY upper(tender_id) ORDER BY tender_id) = 1
