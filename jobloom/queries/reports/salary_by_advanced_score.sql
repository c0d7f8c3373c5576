SELECT advanced_score, avg(salary_lpa_min) AS avg_salary FROM clean_jobs GROUP BY ALL
