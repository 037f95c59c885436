-- Every window of every benchmark item is compared with every run of words in every document.
WITH texts AS (
    SELECT doc_id, item, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item, false AS is_item, text FROM documents
          UNION ALL
          SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark)
), items AS (
    SELECT item, words, least(len(words), 10) AS span FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT item, unnest([words[i : i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM items
), runs AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS start,
           unnest([words[i : i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT span FROM items)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + span)) AS word
          FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
