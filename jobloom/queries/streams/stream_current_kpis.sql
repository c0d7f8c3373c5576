SELECT experience_level, count(*) AS jobs, count(salary_lpa_min) AS salaried_jobs,
    avg(salary_lpa_min) AS avg_salary
FROM newest_jobs
GROUP BY ALL
