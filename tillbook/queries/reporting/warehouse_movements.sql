WITH lines AS (
    SELECT *, first(is_return) OVER (PARTITION BY txn_key, doc_num ORDER BY place) AS incoming
    FROM ${ledger_lines} WHERE posted),
days AS (
    SELECT sku, upper(coalesce(assigned, '')) AS warehouse, day AS business_date,
           CAST(coalesce(sum(abs(qty)) FILTER (NOT incoming), 0) AS DECIMAL(28, 4)) AS issued,
           CAST(coalesce(sum(abs(qty)) FILTER (incoming), 0) AS DECIMAL(28, 4)) AS received
    FROM lines WHERE NOT is_fee AND NOT is_service GROUP BY ALL)
SELECT *, CAST(sum(received - issued) OVER so_far AS DECIMAL(28, 4)) AS balance
FROM days WINDOW so_far AS (PARTITION BY sku, warehouse ORDER BY business_date)
