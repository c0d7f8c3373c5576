-- The cleaned jobs with their crawl bookkeeping and the labels that reports group by.
SELECT c.*, p.run_id, p.scraped_at,
    timezone('UTC', p.scraped_at)::DATE AS scrape_date,
    nullif(trim(regexp_replace(lower(c.company), '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS employer,
    ['Other', 'SQL only', 'Python only', 'SQL + Python'][1 + has_sql + 2 * has_python]
        AS skill_group
FROM clean_jobs c JOIN postings p USING (posting_id)
