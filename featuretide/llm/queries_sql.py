"""DuckDB SQL for the corpus reports that have a single exact result. Assumes all IDs are unique and non-null."""

from string import ascii_lowercase, ascii_uppercase


def _word_ngrams_sql(table: str, key: str, word_pattern: str, width: int) -> str:
    """Build SQL returning each word's position (`place`) and the n-gram of up to `width` words starting there (`run`)."""
    return f"""
    SELECT {key}, place,
           list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (
            SELECT *, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{word_pattern}') AS words
            FROM {table}))"""


_WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
_PUNCTUATION_DELIMITED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE runs AS ({_word_ngrams_sql("documents", "doc_id", _WHITESPACE_DELIMITED_WORD, 3)}),
shingles AS (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle FROM runs WHERE len(run) = 3 OR place = 1),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id, a.size, count(*) = a.size AND a.size = b.size AS is_equal
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id),
components AS (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id),
classes AS (SELECT doc_id, size, min(other_id) AS class_id FROM links WHERE is_equal GROUP BY doc_id, size)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(class_id, doc_id) AS class_id
FROM components LEFT JOIN classes USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH runs AS ({_word_ngrams_sql("documents", "doc_id", _PUNCTUATION_DELIMITED_WORD, 13)}),
item_runs AS ({_word_ngrams_sql("benchmark", "item_id", _PUNCTUATION_DELIMITED_WORD, 13)}),
windows AS (SELECT item_id, run AS words, len(run) AS width FROM item_runs WHERE len(run) = 13 OR place = 1),
beginnings AS (SELECT doc_id, place, width, run[:width] AS words FROM runs, (SELECT DISTINCT width FROM windows)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM beginnings JOIN windows USING (width, words)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id),
lengths AS (SELECT doc_id, count(*) AS words FROM runs GROUP BY doc_id)
SELECT doc_id, coalesce(words, 0) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents LEFT JOIN lengths USING (doc_id) LEFT JOIN hits USING (doc_id)
"""
