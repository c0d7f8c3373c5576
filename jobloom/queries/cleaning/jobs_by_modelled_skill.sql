-- Every job nine times, once per modelled skill, with whether it asks for that skill.
SELECT posting_id, scrape_date, location_clean, experience_level, salary_lpa_min,
    unnest(['SQL', 'Python', 'Excel', 'Power BI', 'Tableau', 'Machine Learning', 'Statistics',
        'AWS', 'Azure']) AS skill,
    unnest([has_sql, has_python, has_excel, has_power_bi, has_tableau, has_machine_learning,
        has_statistics, has_aws, has_azure]) = 1 AS asked
FROM all_jobs
