WITH kept AS (
    SELECT DISTINCT posting_id,
        CASE
            WHEN token IN ('data analyst', 'data analytics', 'analytics') THEN 'data analysis'
            WHEN token = 'bi' THEN 'power bi'
            ELSE token
        END AS skill
    FROM skill_tokens
    WHERE reason IS NULL
)
SELECT posting_id,
    coalesce(list(skill ORDER BY skill) FILTER (skill IS NOT NULL), []) AS skill_list,
    string_agg(skill, ', ' ORDER BY skill) AS key_skills
FROM postings LEFT JOIN kept USING (posting_id)
GROUP BY posting_id
