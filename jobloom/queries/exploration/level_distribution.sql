SELECT experience_level, coalesce(jobs, 0) AS jobs
FROM (SELECT unnest(['Entry', 'Mid', 'Senior']) AS experience_level)
LEFT JOIN jobs_by_level USING (experience_level)
