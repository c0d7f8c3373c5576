WITH readings AS (
    SELECT 'experience_level' AS field, experience AS source, level_compat AS legacy_value,
        experience_level.experience_level AS value
    FROM postings JOIN experience_level USING (posting_id)
    UNION ALL
    SELECT 'salary_lpa_min', salary, salary_lpa_compat::VARCHAR, salary_lpa_min::VARCHAR
    FROM postings JOIN salary_min USING (posting_id)
)
SELECT field, legacy_value, value, count(*) AS postings, min(source) AS example
FROM readings
WHERE legacy_value IS DISTINCT FROM value
GROUP BY ALL
