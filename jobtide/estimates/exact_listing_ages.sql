SELECT query, date_trunc('week', day)::DATE AS week_start, count(*) AS hits, list(day - posted_at) AS ages
FROM valid_hits WHERE day >= posted_at
GROUP BY query, week_start
