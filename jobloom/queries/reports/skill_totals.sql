-- One row per modelled skill, also when there are no jobs.
WITH labels AS (
    SELECT unnest(['SQL', 'Python', 'Excel', 'Power BI', 'Tableau', 'Machine Learning',
        'Statistics', 'AWS', 'Azure']) AS skill
)
SELECT skill,
    count(*) FILTER (asked) AS demand,
    round_even((100 * avg(asked::INT))::DECIMAL(20, 10), 1)::DOUBLE AS pct,
    avg(salary_lpa_min) FILTER (asked) AS avg_salary
FROM labels LEFT JOIN jobs_by_modelled_skill USING (skill)
GROUP BY skill
