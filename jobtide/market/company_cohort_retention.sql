WITH activity AS (
    SELECT company, min(month) OVER (PARTITION BY company) AS cohort,
           date_diff('month', date_trunc('month', min(posted_at) OVER (PARTITION BY company)),
                     date_trunc('month', posted_at)) AS months_since
    FROM cleaned WHERE company <> '' AND posted_at IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT company) AS cohort_size FROM activity GROUP BY cohort)
SELECT cohort, months_since, count(DISTINCT company) AS active_companies, count(*) AS postings,
       cohort_size, active_companies / cohort_size AS retention
FROM activity JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
