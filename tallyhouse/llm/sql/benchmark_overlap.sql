WITH texts AS (
    SELECT 'document' AS role, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', 0, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT role, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 13) AS width,
           words[start:start + width - 1] AS phrase
    FROM worded, generate_series(1, greatest(len(words) - 12, 1)) AS starts(start)
    WHERE role = 'item' AND len(words) > 0
), ahead AS (
    SELECT row_no, start, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM worded WHERE role = 'document')
), phrases AS (
    SELECT row_no, start, width, words[:width] AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS place
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE role = 'document'
