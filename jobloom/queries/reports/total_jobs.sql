SELECT count(*) AS total_jobs FROM postings
