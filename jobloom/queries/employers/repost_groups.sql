WITH RECURSIVE links AS (
    SELECT a.job_url AS a, b.job_url AS b
    FROM all_jobs a JOIN all_jobs b ON split_part(a.job_url, '?', 1) = split_part(b.job_url, '?', 1)
    UNION
    SELECT a.job_url, b.job_url
    FROM all_jobs a JOIN all_jobs b USING (employer, job_description)
    WHERE length(job_description) > 150
), reachable AS (
    SELECT job_url, job_url AS other FROM all_jobs
    UNION
    SELECT job_url, b FROM reachable JOIN links ON a = other
)
SELECT job_url, min(other) AS group_url, count(*) AS group_size FROM reachable GROUP BY job_url
