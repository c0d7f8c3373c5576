WITH RECURSIVE subtree AS (
    SELECT term_id AS top, term_id, lower(term) AS skill FROM skill_terms
    UNION
    SELECT top, child.term_id, lower(child.term)
    FROM subtree JOIN skill_terms child ON child.parent_id = subtree.term_id
), matched AS (
    SELECT DISTINCT top, posting_id, salary_lpa_min
    FROM subtree JOIN jobs_by_listed_skill USING (skill)
)
SELECT t.term_id, t.term,
    (SELECT count(*) FROM subtree WHERE top = t.term_id) AS subtree_terms,
    count(posting_id) AS jobs,
    avg(salary_lpa_min) AS avg_salary
FROM skill_terms t LEFT JOIN matched ON top = t.term_id
GROUP BY t.term_id, t.term
