"""DuckDB SQL reference implementations of corpus queries."""

from songlab.plans.shared_sql import lower_ascii

_WORDS_SQL = rf"""
regexp_extract_all({lower_ascii("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark
), windows AS MATERIALIZED (
    SELECT item, n, unnest([array_to_string(words[i + 1:i + n], ' ')
                            FOR i IN range(len(words) - n + 1)]) AS passage
    FROM items WHERE n > 0
), passages AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + n], ' ')
                   FOR i IN range(len(words) - n + 1)]) AS passage
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item, unnest(range(start, start + n)) AS word
        FROM passages JOIN windows USING (n, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(hits.n_hit > 0, false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
