WITH marked AS (
    SELECT *,
           valid AND row_number() OVER (PARTITION BY ad_id, valid ORDER BY run_id, query_rank, page, pos) = 1
               AS is_first
    FROM checked_hits
)
SELECT query, page, count(DISTINCT (run_id, query_rank)) AS requests, count(*) FILTER (is_first) AS discovered,
       sum(discovered) OVER (PARTITION BY query ORDER BY page)
           / nullif(sum(discovered) OVER (PARTITION BY query), 0) AS share_so_far
FROM marked GROUP BY query, page
