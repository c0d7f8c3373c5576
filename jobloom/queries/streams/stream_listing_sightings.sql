SELECT job_url,
    first(listing_id ORDER BY seen_at, listing_id) AS first_listing_id,
    min(seen_at) AS first_seen_at,
    first(city ORDER BY seen_at, listing_id) AS first_city,
    max(seen_at) AS last_seen_at,
    count(DISTINCT listing_id) AS sightings
FROM listings
WHERE job_url <> ''
GROUP BY job_url
