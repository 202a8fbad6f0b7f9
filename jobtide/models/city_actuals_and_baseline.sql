SELECT city, day, count(*) FILTER (posted_at = day) AS actual,
       count(*) FILTER (posted_at BETWEEN '2024-02-02' AND '2024-02-29') / 28 AS baseline
FROM cleaned, (SELECT DATE '2024-03-01' + n::INT AS day FROM range(28) AS days(n))
WHERE geo_level = 'city' AND city <> ''
GROUP BY city, day
HAVING count(*) FILTER (posted_at < '2024-03-01') >= 30
