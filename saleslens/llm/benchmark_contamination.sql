WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, words[first:first + 12] AS phrase
    FROM split, range(1, greatest(len(words) - 11, 2)) AS firsts(first)
    WHERE is_item AND len(words) > 0
), places AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split WHERE NOT is_item)
), runs AS (
    SELECT id, place, ahead[1:size] AS phrase
    FROM places, (SELECT DISTINCT len(phrase) AS size FROM windows)
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM runs JOIN windows USING (phrase), range(place, place + len(phrase)) AS covered(hit)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
