SELECT * FROM jobs_by_core_score
