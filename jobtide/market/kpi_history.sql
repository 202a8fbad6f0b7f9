SELECT report_day, count(*) AS total_jobs, count(DISTINCT nullif(company, '')) AS companies_distinct,
       count(*) FILTER (posted_at > report_day - 30) AS jobs_last_30_days,
       count(*) FILTER (posted_at > report_day - 7) AS jobs_last_7_days
FROM (SELECT DISTINCT created_at::DATE AS report_day FROM job_postings)
JOIN cleaned ON created_at::DATE <= report_day
GROUP BY report_day
