WITH RECURSIVE spellings AS (
    SELECT employer, count(*) AS postings,
        regexp_replace(employer,
            '( pvt ltd| pvt\. ltd\.| private limited| limited| llp|, inc\.)$', '') AS stem
    FROM all_jobs
    WHERE employer IS NOT NULL
    GROUP BY employer
), shortened AS (
    SELECT stem, place, stem[:place - 1] || stem[place + 1:] AS rest
    FROM (SELECT DISTINCT stem, unnest(range(1, length(stem) + 1)) AS place FROM spellings)
    WHERE length(stem) >= 10
), deletions AS (
    SELECT stem, rest FROM shortened
    WHERE length(rest) >= 10 AND rest IN (SELECT stem FROM spellings)
), links AS (
    SELECT a.stem AS a, b.stem AS b FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT stem, rest FROM deletions
    UNION SELECT rest, stem FROM deletions
), reachable AS (
    SELECT stem, stem AS other FROM spellings
    UNION
    SELECT stem, b FROM reachable JOIN links ON a = other
)
SELECT own.employer,
    first(member.employer ORDER BY member.postings DESC, member.employer) AS canonical,
    own.postings
FROM spellings own JOIN reachable USING (stem) JOIN spellings member ON member.stem = other
GROUP BY own.employer, own.postings
