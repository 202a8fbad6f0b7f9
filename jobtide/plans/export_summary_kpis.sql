WITH figures AS (
    SELECT '2024-03-31 12:00:00' AS generated_at, count(*) AS total_jobs,
           count(DISTINCT nullif(company, '')) AS companies_distinct,
           count(*) FILTER (posted_at >= '2024-03-02') AS jobs_last_30_days,
           count(*) FILTER (posted_at >= '2024-03-25') AS jobs_last_7_days
    FROM cleaned
),
cities AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, city) AS rank, city, count(*) AS city_count
    FROM cleaned GROUP BY city
),
titles AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, title) AS rank, title, count(*) AS title_count
    FROM cleaned GROUP BY title
)
SELECT * FROM (SELECT unnest(range(1, 11)) AS rank, * FROM figures)
LEFT JOIN cities USING (rank)
LEFT JOIN titles USING (rank)
