SELECT count(*) AS total_jobs,
    count(salary_lpa_min) AS salaried_jobs,
    median(salary_lpa_min) AS median_salary,
    round_even(avg(salary_lpa_min)::DECIMAL(35, 10), 2)::DOUBLE AS avg_salary
FROM salary_min
