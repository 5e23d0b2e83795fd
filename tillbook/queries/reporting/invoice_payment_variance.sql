WITH sold AS (
    SELECT card_code, business_date, trans_type, sum(amount) AS g, sum(ticket_tax) AS x
    FROM (SELECT card_code, business_date, trans_type, txn_key, sum(amount) AS amount,
                 arg_min(coalesce(sales_tax, 0), place) AS ticket_tax
          FROM ${day_lines} WHERE posted GROUP BY ALL)
    GROUP BY ALL),
taken AS (SELECT DISTINCT card_code, business_date, trans_type, day_total FROM ${tender_totals}),
billed AS (
    SELECT DISTINCT card_code, business_date, trans_type, true AS billed
    FROM daily_invoices WHERE doc_num > 0)
SELECT card_code, business_date, trans_type, CAST(coalesce(g, 0) AS DECIMAL(28, 4)) AS goods,
       CAST(coalesce(x, 0) AS DECIMAL(28, 4)) AS tax,
       CAST(coalesce(day_total, 0) AS DECIMAL(28, 4)) AS takings,
       CAST(takings - goods - tax AS DECIMAL(28, 4)) AS variance, coalesce(b.billed, false) AS invoiced
FROM sold
FULL JOIN taken USING (card_code, business_date, trans_type)
LEFT JOIN billed b USING (card_code, business_date, trans_type)
