WITH spans AS (
    SELECT coalesce(location_clean, 'Unknown') AS city,
        timezone('UTC', first_scraped_at)::DATE AS opened, scrape_date AS closed
    FROM newest_jobs
), calendar AS (
    SELECT city, unnest((
        SELECT generate_series(min(opened), max(closed), INTERVAL 1 DAY) FROM spans
    ))::DATE AS day
    FROM (SELECT DISTINCT city FROM spans)
)
SELECT day, c.city AS location_clean,
    count(opened) AS open_jobs,
    count(*) FILTER (opened = day) AS first_seen,
    count(*) FILTER (closed = day) AS last_seen
FROM calendar c LEFT JOIN spans s ON s.city = c.city AND day BETWEEN opened AND closed
GROUP BY day, c.city
