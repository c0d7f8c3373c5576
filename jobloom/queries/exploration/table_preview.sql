SELECT * FROM clean_jobs ORDER BY posting_id LIMIT 5
