SELECT effective_at::DATE AS day, count(*) AS count
FROM cleaned WHERE effective_at >= '2024-01-01 12:00:00' GROUP BY day
