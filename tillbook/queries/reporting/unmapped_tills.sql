WITH lines AS (SELECT DISTINCT * FROM ${eligible_rows} WHERE NOT is_excluded),
needs AS (
    SELECT *, upper(trans_type) AS needed FROM lines
    UNION
    SELECT *, duty FROM lines WHERE NOT is_fee)
SELECT upper(drawer) AS drawer, store_no, needed AS duty_type,
       count(*) FILTER (needed = upper(trans_type)) AS header_lines,
       count(*) FILTER (needed = duty AND NOT is_fee) AS item_lines,
       CAST(sum(amount) AS DECIMAL(28, 4)) AS amount, min(day) AS first_day, max(day) AS last_day
FROM needs n
ANTI JOIN store_map m
  ON upper(m.drawer) = upper(n.drawer) AND m.store_no = n.store_no AND upper(m.duty_type) = needed
GROUP BY ALL
