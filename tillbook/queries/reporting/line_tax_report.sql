SELECT company_id, CAST(date_trunc('month', sold_at) AS DATE) AS month,
       upper(coalesce(trans_type, 'DF')) AS trans_type, coalesce(tax_code, '') AS tax_code,
       count(*) AS line_count, CAST(sum(amount_ex_tax) AS DECIMAL(28, 4)) AS base,
       CAST(sum(amount - amount_ex_tax) AS DECIMAL(28, 4)) AS line_tax,
       CAST(coalesce(sum(amount - amount_ex_tax) FILTER (is_return), 0) AS DECIMAL(28, 4)) AS refunded_tax
FROM ${ledger_lines} WHERE posted AND NOT is_fee GROUP BY ALL
