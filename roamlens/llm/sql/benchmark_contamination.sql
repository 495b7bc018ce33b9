WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS stretch
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS word
    FROM stretches d JOIN stretches i USING (stretch) WHERE i.is_item AND NOT d.is_item
), hit_documents AS (
    SELECT id, count(DISTINCT word) AS hits, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hit_documents USING (id) WHERE NOT is_item
