WITH terms AS (
    SELECT DISTINCT lower(term) AS term FROM skill_terms WHERE term <> ''
), described AS MATERIALIZED (
    SELECT posting_id, skill_list, lower(job_description) AS text FROM clean_jobs
), contained AS MATERIALIZED (
    SELECT * FROM described JOIN terms ON contains(text, term)
), occurrences AS (
    WITH RECURSIVE found AS (
        SELECT *, instr(text, term) AS place FROM contained
        UNION ALL
        SELECT * REPLACE (place + instr(text[place + 1:], term) AS place)
        FROM found
        WHERE contains(text[place + 1:], term)
    )
    SELECT * FROM found
)
SELECT DISTINCT posting_id, term, list_contains(skill_list, term) AS is_tagged
FROM occurrences
WHERE NOT regexp_matches(
    substr(' ' || text, place, 1) || substr(text, place + length(term), 1), '[\pL\pN]'
)
