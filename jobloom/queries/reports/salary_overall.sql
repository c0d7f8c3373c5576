SELECT avg_salary FROM headline_kpis
