SELECT experience_level, skill,
    count(*) FILTER (asked) AS jobs_with,
    count(*) FILTER (NOT asked) AS jobs_without,
    avg(salary_lpa_min) FILTER (asked) AS avg_with,
    avg(salary_lpa_min) FILTER (NOT asked) AS avg_without,
    avg_with / nullif(avg_without, 0) AS premium
FROM jobs_by_modelled_skill
WHERE salary_lpa_min IS NOT NULL
GROUP BY experience_level, skill
