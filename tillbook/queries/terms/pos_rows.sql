-- Every POS row with what its columns mean.
SELECT *,
       store || drawer || seq AS pos_key,
       CAST(sold_at AS DATE) AS day,
       CASE WHEN regexp_full_match(trim(store, E' \t\r\n'), '[+-]?[0-9]+')
            THEN coalesce(TRY_CAST(trim(store, E' \t\r\n') AS INTEGER), 0) ELSE 0 END::BIGINT AS store_no,
       CASE WHEN upper(item_duty) IN ('DUTYFREE', 'DF') THEN 'DF' ELSE 'DP' END AS duty,
       upper(trim(sku, E' \t\r\n')) = 'FEE' AS is_fee,
       upper(trim(sku, E' \t\r\n')) = 'SVC' AS is_service,
       upper(item_action) = 'RETURN' AS is_refund,
       NOT is_fee AND duty = 'DF' AND upper(trans_type) = 'DP' AS is_excluded,
       CAST(coalesce(grand_amount - net_amount, 0) AS DECIMAL(18, 4)) AS ticket_tax,
       CASE WHEN upper(view_type) IS DISTINCT FROM 'RETAILTRANSACTIONSTOCKVIEW' THEN 'other_view'
            WHEN coalesce(upper(item_action), '') NOT IN ('SELL', 'RETURN') THEN 'other_action'
            WHEN coalesce(trim(sku, E' \t\r\n'), '') = '' THEN 'no_sku'
            WHEN coalesce(trim(store, E' \t\r\n'), '') = '' THEN 'no_store'
            WHEN coalesce(trim(txn_category, E' \t\r\n'), '') = '' THEN 'no_category' END AS ineligible
FROM pos_lines
