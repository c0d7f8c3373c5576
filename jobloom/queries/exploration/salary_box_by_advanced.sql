SELECT score AS advanced_score, * EXCLUDE (score_name, score)
FROM salary_box_stats
WHERE score_name = 'advanced_score'
