WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY job_url ORDER BY scraped_at, posting_id) AS place,
        place - row_number() OVER (
            PARTITION BY job_url, location_clean, experience_min, salary_lpa_min, key_skills
            ORDER BY scraped_at, posting_id
        ) AS island
    FROM all_jobs
)
SELECT job_url,
    row_number() OVER versions::INT AS version_no,
    min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER versions AS valid_to,
    count(*) AS scrapes,
    location_clean, experience_min, salary_lpa_min, key_skills
FROM numbered
GROUP BY job_url, island, location_clean, experience_min, salary_lpa_min, key_skills
WINDOW versions AS (PARTITION BY job_url ORDER BY min(place))
