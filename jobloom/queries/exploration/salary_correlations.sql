WITH factors AS (
    SELECT ['core_tools_score', 'bi_tools_score', 'advanced_score', 'cloud_score', 'experience_min']
        AS names
), points AS (
    SELECT unnest((SELECT names FROM factors)) AS factor,
        unnest([core_tools_score, bi_tools_score, advanced_score, cloud_score, experience_min])
            AS x,
        salary_lpa_min AS y
    FROM clean_jobs
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY factor ORDER BY x)
            + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY factor ORDER BY y)
            + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS y_rank
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT factor, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM (SELECT unnest(names) AS factor FROM factors) LEFT JOIN ranked USING (factor)
GROUP BY factor
