WITH main_titles AS (
    SELECT company, title AS main_title FROM cleaned WHERE title <> '' GROUP BY company, title
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, title) = 1
)
SELECT company, count(*) AS postings, count(DISTINCT nullif(title, '')) AS titles,
       count(DISTINCT nullif(location, '')) AS locations, main_title,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted, count(DISTINCT month) AS active_months,
       count(*) FILTER (posted_at >= '2024-03-02') AS jobs_last_30_days
FROM cleaned LEFT JOIN main_titles USING (company)
WHERE company <> ''
GROUP BY company, main_title
