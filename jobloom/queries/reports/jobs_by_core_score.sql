SELECT core_tools_score, count(*) AS jobs FROM skill_flags GROUP BY ALL
