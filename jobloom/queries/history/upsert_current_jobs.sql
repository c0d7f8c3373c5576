SELECT job_url, posting_id, first_scraped_at, scraped_at, job_title, company, location_clean,
    experience_level, salary_lpa_min, key_skills
FROM newest_jobs
