SELECT score AS core_tools_score, * EXCLUDE (score_name, score)
FROM salary_box_stats
WHERE score_name = 'core_tools_score'
