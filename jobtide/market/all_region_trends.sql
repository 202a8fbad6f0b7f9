WITH matches AS (
    SELECT label AS region_name, coalesce(posted_at, created_at::DATE) AS day
    FROM job_postings JOIN term_matches ON text = location AND word_list = 'regions'
),
grid AS (SELECT DISTINCT region_name, DATE '2024-01-02' + n::INT AS day FROM region_terms, range(90) AS days(n))
SELECT grid.region_name, grid.day,
       count(*) FILTER (matches.day = grid.day) AS postings, count(matches.day) / 7 AS avg_7d
FROM grid LEFT JOIN matches ON grid.region_name = matches.region_name AND matches.day BETWEEN grid.day - 6 AND grid.day
GROUP BY ALL
