SELECT posting_id, job_title, company, location, experience, salary, posted_time, applicants,
    job_description, s.key_skills, job_url, l.location_clean, e.experience_min,
    e.experience_level, salary_lpa_min, s.skill_list, f.* EXCLUDE (posting_id)
FROM postings
JOIN location_clean l USING (posting_id)
JOIN experience_level e USING (posting_id)
JOIN salary_min USING (posting_id)
JOIN skill_list s USING (posting_id)
JOIN skill_flags f USING (posting_id)
