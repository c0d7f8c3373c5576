SELECT posting_id, TRY_CAST(regexp_extract(experience, '[0-9]+') AS INT) AS experience_min
FROM postings
