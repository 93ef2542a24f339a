WITH worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id::TEXT AS item_id, text, true AS is_item FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0),
phrases AS (
    SELECT row_no, item_id, is_item, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hit_words AS (
    SELECT found.row_no, wanted.item_id, unnest(range(found.start, found.start + found.width)) AS word
    FROM phrases AS found JOIN phrases AS wanted USING (phrase)
    WHERE wanted.is_item AND NOT found.is_item
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hit_words USING (row_no)
GROUP BY row_no, doc_id, n_words
