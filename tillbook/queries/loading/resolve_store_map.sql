SELECT upper(drawer) AS drawer, store_no, upper(duty_type) AS duty_type, card_code, company_id,
       CASE WHEN regexp_full_match(trim(company_id, E' \t\r\n'), '[+-]?[0-9]+')
            THEN coalesce(TRY_CAST(trim(company_id, E' \t\r\n') AS INTEGER), 0)
            ELSE 0 END::BIGINT AS branch_id,
       count(*) OVER till - 1 AS ignored_rows,
       count(DISTINCT (card_code, company_id)) OVER till > 1 AS conflicting
FROM store_map
WINDOW till AS (PARTITION BY upper(drawer), store_no, upper(duty_type))
QUALIFY row_number() OVER (till ORDER BY warehouse, card_code, company_id) = 1
