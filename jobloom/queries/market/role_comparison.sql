SELECT coalesce(lower(role), 'unknown') AS role,
    count(*) AS jobs,
    count(DISTINCT job_url) AS urls,
    avg((experience_level = 'Entry')::INT) AS entry_share,
    avg(salary_lpa_min) AS avg_salary,
    avg(core_tools_score) AS avg_core,
    avg(bi_tools_score) AS avg_bi,
    avg(advanced_score) AS avg_advanced,
    avg(cloud_score) AS avg_cloud
FROM all_jobs LEFT JOIN crawl_runs USING (run_id)
GROUP BY 1
