"""DuckDB reference queries for cross-checking the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines,
        text IS NULL AS absent
    FROM documents
), lines AS (
    SELECT doc_id, source, absent, unnest(lines) AS line, unnest(range(len(lines)))::INT AS number
    FROM split
), judged AS (
    SELECT *, regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        stripped != '' AND count(DISTINCT source) OVER (PARTITION BY stripped) >= 5 AS removed
    FROM lines
)
SELECT doc_id, source,
    if(absent, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), ''))
        AS text,
    count(*) FILTER (removed) AS n_removed_lines,
    coalesce(list(number ORDER BY number) FILTER (removed), []) AS removed_lines
FROM judged
GROUP BY doc_id, source, absent
"""

REPEAT_REMOVAL_DIGESTS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
), repeats AS (
    SELECT *, place + 13 <= size AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM passages
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
