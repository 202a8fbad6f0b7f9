SELECT run_id, query_rank, page, pos, query, id, title, company, location, created, redirect_url,
       count(*) OVER (PARTITION BY run_id, id) AS copies
FROM (SELECT DISTINCT * FROM search_hits)
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY query_rank, page, pos) = 1
