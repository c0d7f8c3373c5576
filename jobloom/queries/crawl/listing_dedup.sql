SELECT * EXCLUDE (run_id, seen_at)
FROM blank_to_null
WHERE job_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY seen_at, listing_id) = 1
