WITH span AS (
    SELECT min(salary_lpa_min) AS lowest, max(salary_lpa_min) AS highest,
        if(lowest = highest, lowest - 0.5, lowest) AS a,
        if(lowest = highest, highest + 0.5, highest) AS b
    FROM salary_min
    HAVING lowest IS NOT NULL
), bins AS (
    SELECT bin, a + (bin - 1) * (b - a) / 20 AS lo, a + bin * (b - a) / 20 AS hi
    FROM (SELECT a, b, unnest(range(1, 21))::INT AS bin FROM span)
)
SELECT bin, lo, hi, count(salary_lpa_min) AS jobs
FROM bins LEFT JOIN salary_min ON salary_lpa_min >= lo AND (salary_lpa_min < hi OR bin = 20)
GROUP BY ALL
