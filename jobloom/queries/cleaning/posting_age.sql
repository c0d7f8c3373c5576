WITH stripped AS (
    SELECT posting_id, scraped_at,
        regexp_replace(lower(posted_time), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS age,
        regexp_replace(applicants, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS applied
    FROM postings
)
SELECT posting_id,
    CASE
        WHEN age IN ('just now', 'today') OR age LIKE '%hour ago' OR age LIKE '%hours ago' THEN 0
        WHEN regexp_full_match(age, '[0-9]{1,4}\+? days? ago')
            THEN regexp_extract(age, '[0-9]+')::INT
        WHEN regexp_full_match(age, '[0-9]{1,4}\+? weeks? ago')
            THEN 7 * regexp_extract(age, '[0-9]+')::INT
    END AS age_days,
    timezone('UTC', scraped_at)::DATE - age_days AS posted_on,
    CASE WHEN regexp_full_match(applied, '[0-9]{1,9}\+?') THEN rtrim(applied, '+')::INT END
        AS applicants_min
FROM stripped
