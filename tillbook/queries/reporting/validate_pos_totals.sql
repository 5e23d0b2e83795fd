WITH tickets AS (
    SELECT transaction_id, CAST(sum(amount) AS DECIMAL(28, 4)) AS line_total,
           CAST(sum(amount - amount_ex_tax) AS DECIMAL(28, 4)) AS line_tax,
           max(net_amount) AS net, max(grand_amount) AS grand,
           count(net_amount + grand_amount) < count(*) AS gaps,
           count(DISTINCT (net_amount, grand_amount)) AS versions
    FROM (SELECT DISTINCT * FROM pos_lines WHERE upper(item_action) IN ('SELL', 'RETURN'))
    GROUP BY transaction_id)
SELECT transaction_id,
       CASE WHEN gaps THEN 'missing_total' WHEN versions > 1 THEN 'varying_total'
            WHEN abs(net - line_total) > 0.01 THEN 'net_mismatch'
            WHEN abs(grand - net - line_tax) > 0.01 THEN 'tax_mismatch' END AS problem,
       line_total, line_tax, net AS net_amount, grand AS grand_amount
FROM tickets WHERE problem IS NOT NULL
