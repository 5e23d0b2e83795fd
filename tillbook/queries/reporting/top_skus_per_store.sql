SELECT store, CAST(row_number() OVER (PARTITION BY store ORDER BY revenue DESC, sku) AS INTEGER) AS rank,
       sku, revenue, units
FROM (SELECT store, sku,
             CAST(sum(CASE WHEN is_return THEN -abs(amount) ELSE abs(amount) END) AS DECIMAL(28, 4))
                 AS revenue,
             CAST(sum(CASE WHEN is_return THEN -abs(qty) ELSE abs(qty) END) AS DECIMAL(28, 4)) AS units
      FROM (FROM ${ledger_lines} QUALIFY ledger_id = min(ledger_id) OVER (PARTITION BY txn_key, line_no))
      WHERE NOT is_fee AND NOT is_service GROUP BY ALL)
QUALIFY rank <= 10
