WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS skill_jobs FROM jobs_by_listed_skill
)
SELECT a.skill AS skill_a, b.skill AS skill_b,
    count(*) AS jobs,
    count(*) * (SELECT count(*) FROM postings) / (max(a.skill_jobs) * max(b.skill_jobs)) AS lift,
    avg(a.salary_lpa_min) AS avg_salary
FROM listed a JOIN listed b ON a.posting_id = b.posting_id AND a.skill < b.skill
GROUP BY 1, 2
HAVING count(*) >= 5
