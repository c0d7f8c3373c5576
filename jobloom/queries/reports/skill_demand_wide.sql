SELECT count(*) FILTER (has_sql = 1) AS sql_demand,
    count(*) FILTER (has_python = 1) AS python_demand,
    count(*) FILTER (has_excel = 1) AS excel_demand,
    count(*) FILTER (has_power_bi = 1) AS powerbi_demand,
    count(*) FILTER (has_tableau = 1) AS tableau_demand
FROM skill_flags
