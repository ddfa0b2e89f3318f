WITH texts AS (
    SELECT
        doc_id, item_id,
        regexp_extract_all(
            translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
lengths AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, item_id, size, unnest(list_transform(
        range(len(words) - size + 1),
        lambda skipped: {'skipped': skipped, 'phrase': words[skipped + 1:skipped + size]}
    ), recursive := true)
    FROM texts JOIN lengths ON doc_id IS NOT NULL OR size = least(len(words), 13)
),
hit_words AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.skipped, doc.skipped + doc.size)) AS word
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT word) AS hit,
        list_sort(list(DISTINCT CAST(item_id AS TEXT))) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
