SELECT skill, round_even(avg_salary::DECIMAL(35, 10), 2)::DOUBLE AS avg_salary FROM salary_by_skill
