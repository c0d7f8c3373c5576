-- An all-text table can't tell '' from null, so here the null profile counts both.
WITH fractions AS (
    SELECT avg((coalesce(COLUMNS(* EXCLUDE (posting_id))::VARCHAR, '') = '')::INT) FROM clean_jobs
)
SELECT 'sql' AS suite, report, item, 'value' AS measure, value FROM sql_report_suite
UNION ALL SELECT 'exploration', * FROM exploration_suite WHERE chart != 'null_profile'
UNION ALL SELECT 'exploration', 'null_profile', name, 'null_fraction', fraction
    FROM fractions UNPIVOT INCLUDE NULLS (fraction FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'dashboard', panel, item, 'jobs', jobs FROM dashboard_refresh
UNION ALL SELECT 'dashboard', panel, item, 'salary', salary FROM dashboard_refresh
