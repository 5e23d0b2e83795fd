SELECT card_code, business_date, trans_type, doc_kind, coalesce(e.ExpenseCode, 0) AS expense_code,
       CAST(sum(coalesce(e.LineTotal, 0)) OVER code AS DECIMAL(28, 4)) AS line_total,
       e.TaxCode AS tax_code, e.DistMethod AS dist_method, e.Billable AS billable, e.VatGroup AS vat_group
FROM (SELECT *, unnest(expenses) AS e, generate_subscripts(expenses, 1) AS expense_place
      FROM ${billed_documents})
WINDOW code AS (PARTITION BY card_code, business_date, trans_type, doc_kind, coalesce(e.ExpenseCode, 0))
QUALIFY row_number() OVER (code ORDER BY place, expense_place) = 1
