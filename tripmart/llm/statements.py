"""Reference SQL, in DuckDB's dialect, that defines the expected results of the word-based queries.

It compares all windows and all pairs by brute force, so it is only suitable for small test tables.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[n : n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL),
links AS (
    SELECT pairs.doc_id, other
    FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reachable.doc_id, links.other
    FROM reachable JOIN links ON links.doc_id = reachable.other)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, unnest([
        CASE WHEN n + 34 <= len(words) THEN array_to_string(words[n : n + 34], ' ') END
        FOR n IN range(1, len(words) + 1)
    ]) AS run
    FROM texts),
counted AS (
    SELECT *, run IS NOT NULL AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM places),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
