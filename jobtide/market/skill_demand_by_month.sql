WITH demand AS (
    SELECT strftime(posted_at, '%Y-%m') AS month, skill, count(*) AS postings FROM posting_skills GROUP BY ALL
),
totals AS (SELECT month, count(*) AS total FROM cleaned GROUP BY month)
SELECT month, skill, postings, postings / total AS share,
       rank() OVER (PARTITION BY month ORDER BY postings DESC) AS rank
FROM demand JOIN totals USING (month)
