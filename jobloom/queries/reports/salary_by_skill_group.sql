SELECT skill_group, avg(salary_lpa_min) AS avg_salary FROM all_jobs GROUP BY ALL
