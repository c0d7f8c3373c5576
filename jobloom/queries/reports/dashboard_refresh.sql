SELECT 'kpi' AS panel, 'all' AS item, total_jobs AS jobs, median_salary AS salary
FROM headline_kpis
UNION ALL SELECT 'salary_distribution', bin, jobs, lo FROM salary_histogram
UNION ALL SELECT 'skill_demand', skill, demand, NULL FROM top_skills
UNION ALL SELECT 'salary_vs_experience', experience_level, count(*), avg(salary_lpa_min)
    FROM clean_jobs GROUP BY experience_level
UNION ALL SELECT 'skill_vs_salary', skill, demand, avg_salary
    FROM skill_totals WHERE skill IN ('SQL', 'Python', 'Power BI', 'Tableau')
UNION ALL SELECT 'tool_combination', * FROM salary_by_tool_combo
