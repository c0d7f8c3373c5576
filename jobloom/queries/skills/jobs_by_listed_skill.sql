-- Every job once per skill in its list.
SELECT posting_id, job_url, scraped_at, salary_lpa_min, unnest(skill_list) AS skill FROM all_jobs
