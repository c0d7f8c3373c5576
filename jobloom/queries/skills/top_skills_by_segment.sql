WITH listed AS (
    SELECT location_clean, experience_level, unnest(skill_list) AS skill
    FROM newest_jobs
    WHERE location_clean IS NOT NULL
)
SELECT location_clean, experience_level,
    row_number() OVER (PARTITION BY location_clean, experience_level
        ORDER BY count(*) DESC, skill)::INT AS skill_rank,
    skill,
    count(*) AS jobs
FROM listed
GROUP BY location_clean, experience_level, skill
QUALIFY skill_rank <= 10
