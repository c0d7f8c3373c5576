SELECT posting_id,
    CASE
        WHEN location IS NULL THEN NULL
        WHEN lower(location) LIKE '%hyderabad%' THEN 'Hyderabad'
        WHEN regexp_matches(lower(location), 'bangalore|bengaluru') THEN 'Bengaluru'
        WHEN lower(location) LIKE '%chennai%' THEN 'Chennai'
        WHEN lower(location) LIKE '%mumbai%' THEN 'Mumbai'
        ELSE 'Other'
    END AS location_clean
FROM postings
