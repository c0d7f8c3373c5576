-- Every stripped token of every posting, with the reason for dropping it, if there is one.
WITH pieces AS (
    SELECT posting_id, unnest(regexp_split_to_array(lower(key_skills), '[,\n]')) AS piece
    FROM postings
)
SELECT posting_id,
    regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS token,
    CASE
        WHEN regexp_matches(token, '\p{Nd}') THEN 'digit'
        WHEN token LIKE '%review%' THEN 'review'
        WHEN regexp_matches(token, 'terms (&|and) conditions|employer home|notices|website|http')
            THEN 'blacklist'
        WHEN length(token) = 1 THEN 'short'
    END AS reason
FROM pieces
WHERE token <> ''
