SELECT t.skill,
    count(*) FILTER (asked) AS demand,
    round_even((100 * avg(asked::INT))::DECIMAL(20, 10), 1)::DOUBLE AS pct
FROM skill_totals t
LEFT JOIN jobs_by_modelled_skill j ON j.skill = t.skill AND experience_level = 'Senior'
GROUP BY t.skill
