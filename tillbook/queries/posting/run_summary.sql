WITH rechecked AS MATERIALIZED (SELECT DISTINCT txn_key, released FROM ${recheck_after_ingest}),
counted(stage, outcome) AS (
    SELECT 'ingest', CASE WHEN disposition = 'repeat' THEN 'duplicate' ELSE disposition END
    FROM ${classify_pos_lines}
    UNION ALL
    SELECT 'stock_recheck', CASE WHEN released THEN 'released' ELSE 'blocked' END FROM rechecked
    UNION ALL
    SELECT 'retry', 'released' FROM ${release_posting_errors}
    WHERE released AND txn_key NOT IN (SELECT txn_key FROM rechecked WHERE released)
    UNION ALL
    SELECT 'documents', outcome FROM ${sync_sales}),
reported(stage, outcome) AS (
    SELECT 'ingest', unnest(['new', 'duplicate', 'excluded', 'unmapped'])
    UNION ALL SELECT 'stock_recheck', unnest(['released', 'blocked'])
    UNION ALL SELECT 'retry', 'released'
    UNION ALL
    SELECT 'documents', unnest(['ready', 'fee_only', 'header_unmapped', 'item_unmapped', 'no_stock']))
SELECT stage, outcome, count(c.stage) AS total
FROM reported LEFT JOIN (FROM counted WHERE EXISTS (FROM store_map)) c USING (stage, outcome)
GROUP BY ALL
