SELECT token, reason, count(DISTINCT posting_id) AS postings
FROM skill_tokens
WHERE reason IS NOT NULL
GROUP BY ALL
