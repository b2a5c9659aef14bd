"""What two of the queries return, in plain DuckDB SQL. The tests hold the queries to it."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

_TOKENIZE_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_TOKENIZE_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TOKENIZE_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE size > 0
),
passages AS (
    SELECT doc_id, size, unnest(
        [{{start: start, passage: array_to_string(words[start:start + size - 1], ' ')}}
         FOR start IN range(1, len(words) - size + 2)], recursive := true)
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM passages JOIN windows USING (passage, size), unnest(range(start, start + size)) AS places(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
