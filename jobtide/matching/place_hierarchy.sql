WITH RECURSIVE parts AS (
    SELECT lower(trim(split_part(location, ',', 1), spaces)) AS place,
           lower(trim(split_part(location, ',', 2), spaces)) AS vote
    FROM job_postings, trim_sets WHERE place <> ''
),
parents AS (
    SELECT place, vote AS parent FROM parts WHERE vote NOT IN ('', place) AND place <> 'italia' GROUP BY place, vote
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, vote) = 1
),
names AS (
    SELECT place, sum(n)::BIGINT AS postings
    FROM (SELECT place, 1 AS n FROM parts UNION ALL SELECT parent, 0 FROM parents) GROUP BY place
),
walks AS (
    SELECT place AS origin, postings, place AS reached, [place] AS visited FROM names
    UNION ALL
    SELECT origin, postings, parent, list_append(visited, parent)
    FROM walks JOIN parents ON place = reached WHERE NOT list_contains(visited, parent)
),
ends AS (
    SELECT origin AS place, arg_max(reached, len(visited)) AS root, count(*) - 1 AS depth FROM walks GROUP BY origin
),
totals AS (SELECT reached AS place, sum(postings)::BIGINT AS total_postings FROM walks GROUP BY reached)
SELECT place, parent, root, depth, postings, total_postings
FROM names LEFT JOIN parents USING (place) JOIN ends USING (place) JOIN totals USING (place)
