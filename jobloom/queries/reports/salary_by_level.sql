SELECT experience_level, round_even(avg(salary_lpa_min)::DECIMAL(35, 10), 2)::DOUBLE AS avg_salary
FROM clean_jobs
GROUP BY experience_level
