SELECT skill, demand, pct, row_number() OVER (ORDER BY demand DESC, skill)::INT AS demand_rank
FROM skill_totals
WHERE skill IN ('SQL', 'Python', 'Excel', 'Power BI', 'Tableau')
