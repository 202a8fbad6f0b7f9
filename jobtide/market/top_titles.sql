SELECT row_number() OVER (ORDER BY count(*) DESC, title) AS rank, title, count(*) AS count
FROM cleaned
GROUP BY title
QUALIFY rank <= 15
