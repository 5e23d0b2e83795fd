-- Each document less the lines that five or more sources have, by exact counts.
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, coalesce(source, '') AS site, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents)),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT site) OVER (PARTITION BY content) >= 5 AS widespread
    FROM lines),
cleaned AS (
    SELECT doc_id, count(*) FILTER (widespread) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT widespread), '') AS text
    FROM judged GROUP BY doc_id)
SELECT doc_id, c.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned c USING (doc_id)
