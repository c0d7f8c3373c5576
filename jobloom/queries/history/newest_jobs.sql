-- The newest scrape of each URL.
SELECT *, min(scraped_at) OVER (PARTITION BY job_url) AS first_scraped_at
FROM all_jobs
QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY scraped_at DESC, posting_id DESC) = 1
