WITH wanted AS (
    SELECT employer, skill AS top_skill
    FROM (SELECT employer, unnest(skill_list) AS skill FROM newest_jobs)
    GROUP BY employer, skill
    QUALIFY row_number() OVER (PARTITION BY employer ORDER BY count(*) DESC, skill) = 1
)
SELECT employer,
    count(*) AS jobs,
    count(DISTINCT location_clean) AS locations,
    median(salary_lpa_min) AS median_salary,
    top_skill
FROM newest_jobs LEFT JOIN wanted USING (employer)
WHERE employer IS NOT NULL
GROUP BY employer, top_skill
