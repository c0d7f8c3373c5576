WITH asking AS (
    SELECT skill, job_url, group_url
    FROM jobs_by_modelled_skill JOIN postings USING (posting_id) JOIN repost_groups USING (job_url)
    WHERE asked
)
SELECT skill, count(job_url) AS scrapes, count(DISTINCT job_url) AS advertisements,
    count(DISTINCT group_url) AS vacancies, scrapes / nullif(vacancies, 0) AS overcount
FROM skill_totals LEFT JOIN asking USING (skill)
GROUP BY skill
