SELECT row_number() OVER (ORDER BY count(*) DESC, company) AS rank, company, count(*) AS count
FROM cleaned
WHERE company <> ''
GROUP BY company
QUALIFY rank <= 15
