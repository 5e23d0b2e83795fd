WITH documents AS (
    FROM ${replies} WHERE succeeded
    QUALIFY row_number() OVER (
        PARTITION BY request_kind, request_key, doc_kind, doc_entry ORDER BY received_at, response_id) = 1)
SELECT response_id, doc_kind, txn_key, card_code, business_date, trans_type, doc_entry, doc_num,
       first(doc_num) OVER request AS kept_doc_num
FROM documents
WINDOW request AS (PARTITION BY request_kind, request_key ORDER BY received_at, response_id)
QUALIFY row_number() OVER request > 1
