SELECT core_tools_score, jobs AS job_count FROM jobs_by_core_score
