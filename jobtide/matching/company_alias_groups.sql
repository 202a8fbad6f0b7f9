WITH RECURSIVE spellings AS (
    SELECT company, count(*) AS postings, regexp_replace(lower(company), '[^\pL\pN]', '', 'g') AS letters
    FROM cleaned WHERE company <> '' GROUP BY company
),
-- Two keys are one edit apart if a wildcard, put in or over one character of each, makes them equal.
wildcards AS (
    SELECT company, letters[1:i] || '?' || letters[i + 1 + replaced:] AS pattern
    FROM (SELECT *, unnest(range(length(letters) + 1)) AS i FROM spellings WHERE length(letters) >= 8),
         range(2) AS r(replaced)
    UNION
    SELECT company, letters FROM spellings WHERE letters <> ''
),
links AS (SELECT DISTINCT a.company AS one, b.company AS other FROM wildcards AS a JOIN wildcards AS b USING (pattern)),
reachable AS (
    SELECT company AS origin, company FROM spellings
    UNION
    SELECT origin, other FROM reachable JOIN links ON one = company
)
SELECT origin AS company, max(s.postings) FILTER (s.company = origin) AS postings,
       first(s.company ORDER BY s.postings DESC, s.company) AS preferred_name,
       count(*) AS group_spellings, sum(s.postings)::BIGINT AS group_postings
FROM reachable JOIN spellings AS s USING (company)
GROUP BY origin
