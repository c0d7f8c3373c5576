SELECT lower(l.city) AS city, l.page_no,
    count(DISTINCT l.listing_id) AS cards,
    count(DISTINCT l.job_url) AS urls,
    count(DISTINCT d.listing_id) AS first_sightings,
    first_sightings / cards AS new_share
FROM listings l LEFT JOIN listing_dedup d ON l.listing_id = d.listing_id
GROUP BY 1, 2
