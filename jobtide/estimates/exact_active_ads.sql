SELECT days.query, days.day,
       count(DISTINCT ad_id) FILTER (hit.day > days.day - 7) AS ads_7d, count(DISTINCT ad_id) AS ads_30d
FROM (SELECT DISTINCT query, day FROM valid_hits) AS days
JOIN valid_hits AS hit ON hit.query = days.query AND hit.day BETWEEN days.day - 29 AND days.day
GROUP BY days.query, days.day
