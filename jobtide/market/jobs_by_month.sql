SELECT month, count(*) AS count FROM cleaned WHERE posted_at IS NOT NULL GROUP BY month
