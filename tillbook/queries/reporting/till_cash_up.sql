WITH tenders AS (
    SELECT *, coalesce(is_change, false) OR coalesce(line_type = 'TenderChange', false) AS handed_back
    FROM pos_tenders LEFT JOIN ${tender_types} ON id = upper(tender_id)),
days AS (
    SELECT upper(coalesce(site, '')) AS site, upper(coalesce(drawer, '')) AS drawer, business_date,
           upper(coalesce(currency, '')) AS currency, coalesce(kind, 'UNMAPPED') AS payment_type,
           CAST(coalesce(sum(amount) FILTER (NOT handed_back AND amount > 0), 0) AS DECIMAL(28, 4)) AS taken,
           CAST(coalesce(sum(amount) FILTER (NOT handed_back AND amount < 0), 0) AS DECIMAL(28, 4))
               AS refunded,
           CAST(coalesce(sum(amount) FILTER (handed_back), 0) AS DECIMAL(28, 4)) AS change_given,
           CAST(sum(amount) AS DECIMAL(28, 4)) AS net
    FROM tenders GROUP BY ALL)
SELECT *, CAST(sum(net) OVER so_far AS DECIMAL(28, 4)) AS running_net
FROM days WINDOW so_far AS (PARTITION BY site, drawer, currency, payment_type ORDER BY business_date)
