WITH daily AS (
    SELECT company, posted_at AS day, count(*) AS postings,
           count(*) / sum(count(*)) OVER (PARTITION BY posted_at) AS day_share
    FROM cleaned WHERE company <> '' AND posted_at IS NOT NULL GROUP BY company, posted_at
)
SELECT d.company, d.day, d.postings, coalesce(sum(earlier.postings), 0)::BIGINT AS prior_postings, d.day_share
FROM daily AS d
LEFT JOIN daily AS earlier ON earlier.company = d.company AND earlier.day BETWEEN d.day - 30 AND d.day - 1
GROUP BY d.company, d.day, d.postings, d.day_share
HAVING d.postings >= 5 AND 6 * d.postings >= prior_postings
