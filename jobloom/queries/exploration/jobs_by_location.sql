SELECT location_clean, count(*) AS jobs
FROM location_clean
WHERE location_clean IS NOT NULL
GROUP BY ALL
