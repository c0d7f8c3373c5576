WITH disclosed AS (
    SELECT posting_id, if(lower(salary) LIKE '%not disclosed%', NULL, lower(salary)) AS salary
    FROM postings
), usable AS (
    SELECT posting_id, [
        regexp_replace(line, '[\t-\r\x85\pZ]', ' ', 'g')
        FOR line IN string_split(salary, chr(10))
        IF line NOT LIKE '%years%' OR line LIKE '%lacs%' OR line LIKE '%lpa%'
    ] AS lines
    FROM disclosed
), matched AS (
    SELECT posting_id,
        [regexp_extract(line, '([0-9][0-9,]*(?:\.[0-9]+)?)'
            || '(?: *(?:[-–]|to) *[0-9][0-9,]*(?:\.[0-9]+)?)? *(?:lac|lakh|lpa)', 1)
            FOR line IN lines] AS amounts,
        [regexp_extract(line, '([0-9]+)(?: *[-–] *[0-9]+)? *(?:lac|lakh|lpa)', 1)
            FOR line IN lines] AS whole_amounts,
        replace([x FOR x IN amounts IF x <> ''][1], ',', '')::DOUBLE AS amount
    FROM usable
)
SELECT posting_id,
    if(amount >= 1000, amount / 100000, amount) AS salary_lpa_min,
    [x FOR x IN whole_amounts IF x <> ''][1]::DOUBLE AS salary_lpa_compat
FROM matched
