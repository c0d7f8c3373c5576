WITH j AS (
    SELECT *, salary_lpa_min AS pay, experience_level AS level, core_tools_score AS core,
        level = 'Senior' AS senior, level IN ('Entry', 'Mid') AS junior
    FROM clean_jobs
), claims AS (
    SELECT 'Most jobs ask for SQL' AS claim, avg(has_sql) AS value, 0.5::DOUBLE AS baseline FROM j
    UNION ALL SELECT 'More jobs ask for SQL than for Python', avg(has_sql), avg(has_python) FROM j
    UNION ALL SELECT 'Most jobs ask for several core tools', avg((core >= 2)::INT), 0.5 FROM j
    UNION ALL SELECT 'Over a quarter of jobs ask for a BI tool',
        avg(least(bi_tools_score, 1)), 0.25 FROM j
    UNION ALL SELECT 'Entry is the largest level', avg((level = 'Entry')::INT),
        greatest(avg((level = 'Mid')::INT), avg(senior::INT)) FROM j
    UNION ALL SELECT 'Senior jobs ask more for ML',
        avg(has_machine_learning) FILTER (senior), avg(has_machine_learning) FILTER (junior) FROM j
    UNION ALL SELECT 'Senior jobs ask more for cloud',
        avg(has_aws | has_azure) FILTER (senior), avg(has_aws | has_azure) FILTER (junior) FROM j
    UNION ALL SELECT 'SQL with Python pays more', avg(pay) FILTER (has_sql + has_python = 2),
        avg(pay) FILTER (has_sql + has_python < 2) FROM j
    UNION ALL SELECT 'Several core tools pay more',
        avg(pay) FILTER (core >= 2), avg(pay) FILTER (core < 2) FROM j
    UNION ALL SELECT 'Advanced skills pay more',
        avg(pay) FILTER (advanced_score > 0), avg(pay) FILTER (advanced_score = 0) FROM j
)
SELECT *, value > baseline AS holds FROM claims
