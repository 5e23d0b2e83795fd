-- Each document's measures, what its source's frequent lines cost it, and whether it stays.
WITH texts AS MATERIALIZED (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER five AS spelled, count(*) OVER five AS width
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (FROM windows WHERE width = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1))
    GROUP BY doc_id),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS parts, len(parts) AS size,
           lower(regexp_replace(array_to_string(parts, ' '), '[0-9]+', '0', 'g')) AS normalised
    FROM (SELECT doc_id, host, unnest(string_split(whole, chr(10))) AS line FROM texts)
    WHERE size > 0),
losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled,
           count(*) FILTER (frequent) AS lost_lines, sum(size) FILTER (frequent) AS lost_words
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY host, normalised)
                  > CASE WHEN size < 3 THEN 10 ELSE 3 END AS frequent
        FROM lines)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           coalesce(doubled, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           coalesce(lost_lines, 0) AS n_removed_lines,
           CAST(coalesce(lost_words, 0) AS BIGINT) AS n_removed_words,
           n_removed_words > 0 AND (n_words - n_removed_words < 10
               OR 100 * (n_words - n_removed_words) < 30 * n_words) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, n_removed_lines, n_removed_words, depleted
FROM measured
