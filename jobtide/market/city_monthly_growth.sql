WITH monthly AS (
    SELECT city, month, year(posted_at) * 12 + month(posted_at) AS n, count(*) AS postings
    FROM cleaned WHERE geo_level = 'city' AND city <> '' AND posted_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.city, m.month, m.postings,
       coalesce(month_before.postings, 0) AS previous_month,
       coalesce(year_before.postings, 0) AS previous_year,
       (m.postings - month_before.postings) / month_before.postings AS growth,
       (sum(m.postings) OVER (PARTITION BY m.city ORDER BY m.n))::BIGINT AS running_total
FROM monthly AS m
LEFT JOIN monthly AS month_before ON month_before.city = m.city AND month_before.n = m.n - 1
LEFT JOIN monthly AS year_before ON year_before.city = m.city AND year_before.n = m.n - 12
