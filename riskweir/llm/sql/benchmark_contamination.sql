WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), ahead AS MATERIALIZED (
    SELECT serial, item_id, start, n_words,
        list(word) OVER (PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (
        SELECT serial, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(n_words)) AS start
        FROM worded
    )
), windows AS (
    SELECT item_id, len(run) AS length, array_to_string(run, ' ') AS phrase
    FROM ahead
    WHERE item_id IS NOT NULL AND len(run) = least(n_words, 13)
), runs AS (
    SELECT serial, start, array_to_string(run[:length], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT length FROM windows) ON length <= len(run)
    WHERE item_id IS NULL
), hits AS (
    SELECT serial, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT serial, item_id, unnest(range(start, start + length)) AS place FROM runs JOIN windows USING (phrase))
    GROUP BY serial
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (serial)
WHERE item_id IS NULL
