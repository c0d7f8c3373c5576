SELECT trim(regexp_replace(regexp_replace(lower(salary), '[0-9]+', '9', 'g'),
        '[\t-\r\x85\pZ]+', ' ', 'g')) AS form,
    count(*) AS postings,
    min(salary) AS example
FROM postings JOIN salary_min USING (posting_id)
WHERE salary_lpa_min IS NULL AND form <> '' AND lower(salary) NOT LIKE '%not disclosed%'
GROUP BY form
