-- The window's distinct tenders, each with every counter of its upload and its ledger match, if any.
SELECT t.*, c.seq, l.txn_key, l.company_no
FROM (SELECT DISTINCT * REPLACE (coalesce(is_change, false) AS is_change) FROM pos_tenders
      WHERE business_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-30') t
LEFT JOIN (SELECT DISTINCT transaction_id, seq FROM pos_lines) c USING (transaction_id)
LEFT JOIN (SELECT * FROM ${ledger_lines}
           QUALIFY row_number() OVER (PARTITION BY drawer, day, seq ORDER BY txn_key, ledger_id) = 1) l
  ON l.drawer = t.drawer AND l.day = t.business_date AND l.seq = c.seq
