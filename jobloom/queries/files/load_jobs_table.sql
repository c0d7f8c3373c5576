WITH spelled AS (
    SELECT * REPLACE (
        to_json(skill_list) AS skill_list,
        if(salary_lpa_min::VARCHAR LIKE '%e%',
            regexp_replace(salary_lpa_min::VARCHAR::DECIMAL(38, 12)::VARCHAR, '(\..+?)0*$', '\1'),
            salary_lpa_min::VARCHAR) AS salary_lpa_min
    )
    FROM clean_jobs
)
SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM spelled
