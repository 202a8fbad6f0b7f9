SELECT row_number() OVER (ORDER BY count(*) DESC, province) AS rank, province, count(*) AS count
FROM cleaned
WHERE geo_level = 'province'
GROUP BY province
QUALIFY rank <= 15
