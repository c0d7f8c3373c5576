WITH scored AS (
    SELECT unnest(['core_tools_score', 'advanced_score']) AS score_name,
        unnest([core_tools_score, advanced_score]) AS score,
        salary_lpa_min AS pay
    FROM clean_jobs
    WHERE salary_lpa_min IS NOT NULL
), boxes AS (
    SELECT score_name, score, quantile_cont(pay, 0.25) AS q1, median(pay) AS median,
        quantile_cont(pay, 0.75) AS q3
    FROM scored
    GROUP BY ALL
), whiskers AS (
    SELECT score_name, score, count(*) AS n, q1, median, q3,
        least(q1, min(pay) FILTER (pay >= q1 - 1.5 * (q3 - q1))) AS whisker_lo,
        greatest(q3, max(pay) FILTER (pay <= q3 + 1.5 * (q3 - q1))) AS whisker_hi
    FROM scored JOIN boxes USING (score_name, score)
    GROUP BY score_name, score, q1, median, q3
)
SELECT whiskers.*, count(*) FILTER (pay NOT BETWEEN whisker_lo AND whisker_hi) AS outliers
FROM whiskers JOIN scored USING (score_name, score)
GROUP BY ALL
