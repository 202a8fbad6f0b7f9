SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, title) AS rank, title,
       count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM cleaned
WHERE geo_level = 'city' AND city <> ''
GROUP BY city, title
QUALIFY rank <= 10
