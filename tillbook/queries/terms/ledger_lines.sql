-- Every ledger line with what its columns mean. `place` is its rank in line order.
SELECT *,
       row_number() OVER (ORDER BY sold_at, txn_key, line_no, ledger_id) AS place,
       CAST(sold_at AS DATE) AS day,
       CASE WHEN regexp_full_match(trim(store, E' \t\r\n'), '[+-]?[0-9]+')
            THEN coalesce(TRY_CAST(trim(store, E' \t\r\n') AS INTEGER), 0) ELSE 0 END::BIGINT AS store_no,
       CASE WHEN regexp_full_match(trim(company_id, E' \t\r\n'), '[+-]?[0-9]+')
            THEN coalesce(TRY_CAST(trim(company_id, E' \t\r\n') AS INTEGER), 0)
            ELSE 0 END::BIGINT AS company_no,
       upper(trim(sku, E' \t\r\n')) = 'FEE' AS is_fee,
       upper(trim(sku, E' \t\r\n')) = 'SVC' AS is_service,
       coalesce(doc_num > 0, false) AS posted,
       coalesce(doc_num, -1) = -1 AS unposted,
       nullif(trim(warehouse, E' \t\r\n'), '') AS assigned,
       CASE WHEN is_return THEN 'return' ELSE 'delivery' END AS line_kind
FROM sales_ledger
