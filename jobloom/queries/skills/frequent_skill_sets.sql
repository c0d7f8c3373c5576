WITH RECURSIVE listed AS (
    SELECT posting_id, salary_lpa_min, unnest(skill_list) AS skill FROM newest_jobs
), grown AS (
    SELECT posting_id, salary_lpa_min, []::VARCHAR[] AS members FROM newest_jobs
    UNION ALL
    SELECT grown.posting_id, grown.salary_lpa_min, list_append(members, skill)
    FROM grown
    JOIN listed ON listed.posting_id = grown.posting_id AND skill > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, skill)
        >= greatest(10, (SELECT count(*) / 100 FROM newest_jobs))
)
SELECT array_to_string(members, ', ') AS skills, len(members)::INT AS set_size,
    count(*) AS jobs, avg(salary_lpa_min) AS avg_salary
FROM grown
WHERE len(members) >= 2
GROUP BY members
