SELECT skill, avg_salary FROM skill_totals WHERE skill IN ('SQL', 'Python', 'Power BI')
