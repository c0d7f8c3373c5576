WITH located AS (
    SELECT *, avg(asked::INT) OVER (PARTITION BY skill) AS overall
    FROM jobs_by_modelled_skill
    WHERE location_clean IS NOT NULL
)
SELECT location_clean, skill,
    count(*) FILTER (asked) AS demand,
    avg(asked::INT) AS share,
    avg(asked::INT) / nullif(max(overall), 0) AS lift,
    median(salary_lpa_min) FILTER (asked) AS median_salary
FROM located
GROUP BY location_clean, skill
