WITH searches AS (
    SELECT run_id, role, max_pages, unnest(cities) AS city,
        generate_subscripts(cities, 1)::INT AS city_ord
    FROM crawl_runs
), visits AS (
    SELECT *, unnest(range(1, max_pages + 1))::INT AS page_no FROM searches WHERE city IS NOT NULL
)
SELECT run_id, city_ord, page_no, city,
    'https://www.jobs.example/' || replace(role, ' ', '-') || '-jobs-in-'
    || CASE lower(city)
        WHEN 'hyderabad' THEN 'hyderabad-secunderabad'
        WHEN 'bengaluru' THEN 'bengaluru-bangalore'
        ELSE lower(city)
    END
    || if(page_no = 1, '', '-' || page_no || '?page=' || page_no) AS url
FROM visits
