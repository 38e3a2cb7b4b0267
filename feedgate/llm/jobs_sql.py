"""DuckDB reference queries used to test two of the corpus jobs. They compare every window by brute force."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')))
           AS run
    FROM texts WHERE is_item AND len(words) > 0),
runs AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')))
           AS run
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE is_item IS NULL),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, ifnull(n_hit, 0) AS n_hit, ifnull(n_items, 0) AS n_items,
       sha256(ifnull(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE is_item IS NULL"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)),
runs AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM (SELECT *, run IS NOT NULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
          FROM runs))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE is_removed) AS n_removed,
       sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
