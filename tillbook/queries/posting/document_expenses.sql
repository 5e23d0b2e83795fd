WITH charges AS (
    SELECT txn_key, unnest([1, 2]) AS expense_code, unnest([tax, fee]) AS value
    FROM (SELECT txn_key, abs(arg_min(sales_tax, place)) AS tax, abs(sum(amount) FILTER (is_fee)) AS fee
          FROM ${pending} GROUP BY txn_key HAVING NOT bool_and(is_fee)))
SELECT txn_key, expense_code, CAST(round_even(value, 2) AS DECIMAL(18, 2)) AS line_total,
       'dNone' AS distribution_method
FROM charges WHERE value > 0
