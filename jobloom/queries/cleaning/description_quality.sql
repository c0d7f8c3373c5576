SELECT posting_id,
    coalesce(
        length(job_description) >= 50
        AND len(regexp_extract_all(job_description, '[^\t-\r\x85\pZ]+')) >= 5
        AND regexp_matches(job_description, '[\pL\pN]')
        AND NOT regexp_matches(lower(job_description),
            'beware of imposters|about the company|reviews|salary insights|read more|home|'
            || 'contact us|privacy policy|terms and conditions|security guidelines|fraud alert'),
        false
    ) AS is_valid
FROM postings
