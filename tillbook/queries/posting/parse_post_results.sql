WITH replies AS (
    SELECT DISTINCT *, http_status BETWEEN 200 AND 299 AS ok,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM erp_responses)
SELECT response_id, doc_kind,
       coalesce(ok AND json_type(doc, '$.DocEntry') IN ('BIGINT', 'UBIGINT')
                   AND json_type(doc, '$.DocNum') IN ('BIGINT', 'UBIGINT'), false) AS succeeded,
       CASE WHEN succeeded THEN TRY_CAST(doc ->> '$.DocEntry' AS BIGINT) END AS doc_entry,
       CASE WHEN succeeded THEN TRY_CAST(doc ->> '$.DocNum' AS BIGINT) END AS doc_num,
       CASE WHEN succeeded THEN NULL
            WHEN ok THEN 'no response'
            WHEN json_type(doc, '$.error.message.value') = 'VARCHAR' THEN doc ->> '$.error.message.value'
            ELSE coalesce(body, '') END AS error
FROM replies
