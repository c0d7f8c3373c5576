WITH vacancies AS (
    SELECT arg_max(experience_level, (scraped_at, posting_id)) AS experience_level,
        (max(scrape_date) - min(scrape_date))::INT AS days,
        (SELECT max(scrape_date) FROM all_jobs) - max(scrape_date) > 14 AS is_closed
    FROM all_jobs JOIN repost_groups USING (job_url)
    GROUP BY group_url
), counted AS (
    SELECT experience_level, days,
        (sum(count(*)) OVER (PARTITION BY experience_level ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_closed) AS closed, count(*) FILTER (NOT is_closed) AS still_open
    FROM vacancies
    GROUP BY experience_level, days
)
SELECT *,
    product(1 - closed / at_risk) OVER (PARTITION BY experience_level ORDER BY days) AS survival
FROM counted
