"""DuckDB equivalents of the corpus jobs that can be expressed in plain SQL."""

FIND_BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), item_windows AS (
    SELECT DISTINCT id AS item_id, n, array_to_string(words[place:place + n - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS n, unnest(range(1, len(words) - n + 2)) AS place
          FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([array_to_string(words[p:p + n - 1], ' ') FOR p IN range(1, len(words) - n + 2)])
            AS phrase
    FROM texts, (SELECT DISTINCT n FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + n)) AS word
          FROM document_windows JOIN item_windows USING (n, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
