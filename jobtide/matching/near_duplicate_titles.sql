WITH titles AS (
    SELECT company, title, list_distinct(regexp_extract_all(title, '[\pL\pN]+')) AS words
    FROM (SELECT DISTINCT company, lower(title) AS title FROM cleaned WHERE company <> '')
),
pairs AS (
    SELECT a.company, a.title AS title_a, b.title AS title_b,
           len(list_intersect(a.words, b.words)) AS in_both, len(a.words) + len(b.words) - in_both AS in_either
    FROM titles AS a JOIN titles AS b ON a.company = b.company AND a.title < b.title
)
SELECT company, title_a, title_b, in_both / in_either AS similarity
FROM pairs WHERE in_both > 0 AND 5 * in_both >= 4 * in_either
