SELECT job_url,
    if(count(fetch_id) = 0, 'not_fetched', 'fetch_failed') AS reason,
    count(DISTINCT fetch_id) AS attempts,
    max(fetched_at) AS last_attempt_at,
    last(fetch_error ORDER BY fetched_at, fetch_id) AS last_error
FROM listing_dedup LEFT JOIN detail_pages ON url = job_url
GROUP BY job_url
HAVING count(html) = 0
