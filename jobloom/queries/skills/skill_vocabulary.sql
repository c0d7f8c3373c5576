SELECT skill,
    count(*) AS jobs,
    count(DISTINCT job_url) AS urls,
    avg(salary_lpa_min) AS avg_salary,
    min(scraped_at) AS first_seen_at,
    skill IN (SELECT lower(term) FROM skill_terms) AS in_taxonomy
FROM jobs_by_listed_skill
GROUP BY skill
