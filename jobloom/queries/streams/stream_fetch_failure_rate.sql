WITH spread AS (
    SELECT DISTINCT fetch_id, html IS NULL AS failed,
        time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS period_start
    FROM detail_pages
)
SELECT period_start, count(*) AS fetches, count(*) FILTER (failed) AS failures,
    failures / fetches AS failure_rate
FROM spread
GROUP BY period_start
