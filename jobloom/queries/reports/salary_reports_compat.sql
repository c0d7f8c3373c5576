WITH legacy AS (
    SELECT posting_id, level_compat, advanced_score, skill_group,
        coalesce(salary_lpa_compat, 0) AS pay
    FROM all_jobs JOIN salary_min USING (posting_id) JOIN experience_level USING (posting_id)
)
SELECT 'salary_overall' AS report, 'all' AS item, count(*) AS jobs,
    round_even(avg(pay)::DECIMAL(35, 10), 2)::DOUBLE AS avg_salary
FROM legacy
UNION ALL
SELECT 'salary_by_level', level_compat, count(*), round_even(avg(pay)::DECIMAL(35, 10), 2)
FROM legacy GROUP BY level_compat
UNION ALL
SELECT 'salary_by_skill', v.skill, count(pay), avg(pay)
FROM view_skill_salary v
LEFT JOIN jobs_by_modelled_skill j ON j.skill = v.skill AND asked
LEFT JOIN legacy USING (posting_id)
GROUP BY v.skill
UNION ALL
SELECT 'salary_by_advanced_score', advanced_score, count(*), avg(pay) FROM legacy GROUP BY ALL
UNION ALL
SELECT 'salary_by_skill_group', skill_group, count(*), avg(pay) FROM legacy GROUP BY ALL
