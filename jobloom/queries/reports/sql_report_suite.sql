SELECT 'total_jobs' AS report, 'all' AS item, total_jobs::DOUBLE AS value FROM total_jobs
UNION ALL SELECT 'jobs_by_level', * FROM jobs_by_level
UNION ALL SELECT 'jobs_by_core_score', * FROM jobs_by_core_score
UNION ALL SELECT 'jobs_by_combo_score', * FROM jobs_by_combo_score
UNION ALL SELECT 'skill_demand', * FROM top_skills
UNION ALL SELECT 'advanced_cloud_demand', skill, demand FROM skill_totals
    WHERE skill IN ('Machine Learning', 'AWS', 'Azure')
UNION ALL SELECT 'core_demand_pct', skill, pct FROM skill_totals
    WHERE skill IN ('SQL', 'Python', 'Excel')
UNION ALL SELECT 'salary_by_skill', * FROM view_skill_salary
UNION ALL SELECT 'salary_by_advanced_score', * FROM salary_by_advanced_score
UNION ALL SELECT 'salary_overall', 'all', * FROM salary_overall
UNION ALL SELECT 'salary_by_level', * FROM salary_by_level
UNION ALL SELECT 'salary_by_skill_rounded', * FROM salary_by_skill_rounded
