SELECT has_sql + has_python + has_power_bi AS combo_score, count(*) AS jobs
FROM skill_flags
GROUP BY ALL
