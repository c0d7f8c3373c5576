SELECT DISTINCT listing_id, fetch_id, job_url,
    (epoch_us(fetched_at) - epoch_us(seen_at)) // 1000000 AS delay_seconds,
    html IS NOT NULL AS succeeded
FROM listings
JOIN detail_pages ON url = job_url AND fetched_at BETWEEN seen_at AND seen_at + INTERVAL 24 HOUR
