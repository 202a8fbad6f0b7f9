WITH listings AS (
    SELECT query, max(day) - min(day) + 1 AS days, max(day) <= (SELECT max(day) FROM valid_hits) - 7 AS is_closed
    FROM valid_hits GROUP BY query, ad_id
    HAVING min(day) > (SELECT min(day) FROM valid_hits)
),
steps AS (
    SELECT step.query, step.days, count(*) AS at_risk,
           count(*) FILTER (is_closed AND listings.days = step.days) AS closed
    FROM (SELECT DISTINCT query, days FROM listings) AS step
    JOIN listings ON listings.query = step.query AND listings.days >= step.days
    GROUP BY step.query, step.days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY query ORDER BY days) AS survival FROM steps
