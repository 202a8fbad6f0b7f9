WITH ranked AS (
    SELECT month, year(posted_at) * 12 + month(posted_at) AS n, company, count(*) AS postings,
           row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, company) AS rank
    FROM cleaned WHERE company <> '' AND posted_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.month, m.rank, m.company, m.postings,
       earlier.rank AS previous_rank, coalesce(earlier.postings, 0) AS previous_postings
FROM ranked AS m LEFT JOIN ranked AS earlier ON earlier.company = m.company AND earlier.n = m.n - 1
WHERE m.rank <= 15
