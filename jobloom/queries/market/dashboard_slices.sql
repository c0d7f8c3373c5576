WITH placed AS (
    SELECT coalesce(location_clean, 'Unknown') AS city, experience_level AS level,
        skill_group AS tools, job_url, salary_lpa_min
    FROM all_jobs
)
SELECT coalesce(city, 'All') AS location_clean,
    coalesce(level, 'All') AS experience_level,
    coalesce(tools, 'All') AS skill_group,
    count(*) AS jobs,
    count(DISTINCT job_url) AS urls,
    avg(salary_lpa_min) AS avg_salary,
    median(salary_lpa_min) AS median_salary
FROM placed
GROUP BY CUBE (city, level, tools)
HAVING count(*) > 0
