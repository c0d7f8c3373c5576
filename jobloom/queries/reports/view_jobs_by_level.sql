SELECT * FROM jobs_by_level
