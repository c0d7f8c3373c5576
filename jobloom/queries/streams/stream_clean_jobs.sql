SELECT * EXCLUDE (run_id, scraped_at, employer, skill_group) FROM all_jobs
