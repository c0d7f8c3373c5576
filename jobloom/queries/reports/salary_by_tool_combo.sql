SELECT ['None', 'SQL', 'Python', 'SQL + Python', 'Power BI', 'SQL + Power BI', 'Python + Power BI',
        'SQL + Python + Power BI'][1 + has_sql + 2 * has_python + 4 * has_power_bi] AS combo,
    count(*) AS jobs,
    avg(salary_lpa_min) AS avg_salary
FROM clean_jobs
GROUP BY ALL
