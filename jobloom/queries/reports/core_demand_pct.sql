SELECT max(pct) FILTER (skill = 'SQL') AS sql_demand,
    max(pct) FILTER (skill = 'Python') AS python_demand,
    max(pct) FILTER (skill = 'Excel') AS excel_demand
FROM skill_totals
