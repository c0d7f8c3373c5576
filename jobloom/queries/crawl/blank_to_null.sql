SELECT listing_id, run_id,
    nullif(COLUMNS('^(job_title|company|location|experience|posted_time|job_url|city)$'), ''),
    page_no, seen_at
FROM listings
