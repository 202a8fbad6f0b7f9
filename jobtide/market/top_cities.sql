SELECT row_number() OVER (ORDER BY count(*) DESC, city) AS rank, city, count(*) AS count
FROM cleaned
WHERE geo_level = 'city'
GROUP BY city
QUALIFY rank <= 15
