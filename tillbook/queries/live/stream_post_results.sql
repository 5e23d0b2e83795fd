SELECT request_kind, request_key, attempts, failures,
       CASE WHEN succeeded THEN 'posted' ELSE 'failed' END AS state,
       received_at AS answered_at, doc_num, error
FROM ${answers}
