-- The quotient is taken in whole millionths, because DuckDB divides decimals as floats.
WITH scaled AS (
    SELECT *, CAST(abs(amount)::DECIMAL(38, 4) * 10000 AS HUGEINT) * 1000000 AS n,
           nullif(CAST(abs(qty)::DECIMAL(38, 4) * 10000 AS HUGEINT), 0) AS d,
           n // d + CASE WHEN 2 * (n % d) > d OR (2 * (n % d) = d AND (n // d) % 2 = 1)
                         THEN 1 ELSE 0 END AS millionths
    FROM ${pending} WHERE NOT is_fee)
SELECT ledger_id, txn_key, line_no, sku AS item_code, abs(qty) AS quantity,
       CAST(coalesce(millionths::DECIMAL(26, 0) * 0.000001, list_price) AS DECIMAL(25, 6)) AS unit_price
FROM scaled
