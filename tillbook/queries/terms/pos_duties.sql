-- For each ledger line, the lowest and highest duty that its POS rows give; null without any.
SELECT l.ledger_id, min(p.says) AS lowest, max(p.says) AS highest
FROM sales_ledger l
LEFT JOIN (SELECT DISTINCT drawer, seq, line_no,
                  CASE WHEN upper(rtrim(item_duty, ' ')) = 'DUTYFREE' THEN 'DF' ELSE 'DP' END AS says
           FROM pos_lines) p
  ON upper(rtrim(p.drawer, ' ')) = upper(rtrim(l.drawer, ' ')) AND p.seq = l.seq AND p.line_no = l.line_no
GROUP BY ALL
