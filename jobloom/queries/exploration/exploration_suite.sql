WITH boxes AS (
    SELECT if(score_name = 'advanced_score', 'salary_box_by_advanced', 'salary_box_by_core'), score,
        unnest(['n', 'q1', 'median', 'q3', 'whisker_lo', 'whisker_hi', 'outliers']),
        unnest([n, q1, median, q3, whisker_lo, whisker_hi, outliers])
    FROM salary_box_stats
)
SELECT 'shape' AS chart, 'all' AS item, unnest(['rows', 'columns']) AS measure,
    unnest([total_jobs, 31])::DOUBLE AS value
FROM total_jobs
UNION ALL SELECT 'null_profile', column_name, 'null_fraction', null_fraction FROM null_profile
UNION ALL SELECT 'salary_histogram', bin, unnest(['lo', 'hi', 'jobs']), unnest([lo, hi, jobs])
    FROM salary_histogram
UNION ALL SELECT 'skill_demand_ranked', skill, unnest(['demand', 'pct', 'demand_rank']),
    unnest([demand, pct, demand_rank]) FROM skill_demand_ranked
UNION ALL SELECT * FROM boxes
UNION ALL SELECT 'jobs_by_location', location_clean, 'jobs', jobs FROM jobs_by_location
UNION ALL SELECT 'level_distribution', experience_level, 'jobs', jobs FROM level_distribution
UNION ALL SELECT 'core_score_distribution', core_tools_score, 'jobs', jobs FROM jobs_by_core_score
UNION ALL SELECT 'bi_demand', skill, 'jobs', demand FROM bi_demand
