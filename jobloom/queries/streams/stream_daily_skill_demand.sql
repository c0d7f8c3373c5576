SELECT scrape_date AS day, skill, count(*) AS demand, avg(salary_lpa_min) AS avg_salary
FROM jobs_by_modelled_skill
WHERE asked
GROUP BY ALL
