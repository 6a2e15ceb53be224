WITH texts AS (
    SELECT row_number() OVER () AS row_no, id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row_no, id, is_item, place, width, ahead[:width] AS phrase
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (
            SELECT row_no, id, is_item, len(words) AS size, unnest(words) AS word,
                unnest(range(len(words))) AS place
            FROM texts
        )
    ) JOIN widths ON width <= len(ahead) AND (NOT is_item OR width = least(size, 10))
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT d.row_no, b.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
        FROM windows d JOIN windows b USING (phrase)
        WHERE b.is_item AND NOT d.is_item
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
