SELECT skill, demand FROM skill_totals WHERE skill IN ('Power BI', 'Tableau')
