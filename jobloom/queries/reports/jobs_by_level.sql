SELECT experience_level, count(*) AS jobs FROM experience_level GROUP BY ALL
