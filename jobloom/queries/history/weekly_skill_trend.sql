WITH firsts AS (
    SELECT posting_id, date_trunc('week', scrape_date)::DATE AS week_start
    FROM all_jobs
    QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY scraped_at, posting_id) = 1
), calendar AS (
    SELECT skill, unnest((
        SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM firsts
    ))::DATE AS week_start
    FROM skill_totals
), weekly AS (
    SELECT week_start, skill, count(asked) AS new_jobs, count(*) FILTER (asked) AS demand
    FROM calendar
    LEFT JOIN (SELECT * FROM firsts JOIN jobs_by_modelled_skill USING (posting_id))
        USING (week_start, skill)
    GROUP BY ALL
)
SELECT *,
    demand / nullif(new_jobs, 0) AS share,
    sum(demand) OVER recent / nullif(sum(new_jobs) OVER recent, 0) AS share_4w
FROM weekly
WINDOW recent AS (PARTITION BY skill ORDER BY week_start ROWS 3 PRECEDING)
