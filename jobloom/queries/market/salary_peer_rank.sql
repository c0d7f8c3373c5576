WITH placed AS (
    SELECT posting_id, salary_lpa_min AS pay,
        count(*) OVER peer_group AS peers,
        percent_rank() OVER (peer_group ORDER BY salary_lpa_min) AS pct_rank,
        quantile_cont(salary_lpa_min, 0.25) OVER peer_group AS q1,
        quantile_cont(salary_lpa_min, 0.75) OVER peer_group AS q3
    FROM clean_jobs
    WHERE salary_lpa_min IS NOT NULL
    WINDOW peer_group AS (PARTITION BY experience_level, location_clean)
)
SELECT posting_id, peers, pct_rank,
    pay NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
FROM placed
