SELECT row_number() OVER (ORDER BY count(*) DESC, company) AS rank, company, count(*) AS count
FROM (SELECT trim(company, spaces) AS company FROM last_valid_hits, trim_sets)
WHERE company <> ''
GROUP BY company
QUALIFY rank <= 15
