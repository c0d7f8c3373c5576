SELECT *,
    CASE
        WHEN experience_min <= 2 THEN 'Entry'
        WHEN experience_min <= 5 THEN 'Mid'
        WHEN experience_min > 5 THEN 'Senior'
        ELSE 'Unknown'
    END AS experience_level,
    replace(experience_level, 'Unknown', 'Senior') AS level_compat
FROM experience_min
