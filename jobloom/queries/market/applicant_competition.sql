WITH rated AS (
    SELECT experience_level, skill_list, applicants_min / (age_days + 1) AS rate,
        median(rate) OVER (PARTITION BY experience_level) AS usual
    FROM newest_jobs JOIN posting_age USING (posting_id)
)
SELECT experience_level, skill, count(*) AS jobs, count(rate) AS measured_jobs,
    median(rate) AS median_rate, median_rate / nullif(max(usual), 0) AS competition
FROM (SELECT *, unnest(skill_list) AS skill FROM rated)
GROUP BY experience_level, skill
