SELECT ad_id, title, company, location, url, posted_at,
       min(fetched_at) OVER (PARTITION BY ad_id) AS created_at, run_id AS last_run_id
FROM loadable_hits
WHERE run_id IN (SELECT run_id FROM search_hits GROUP BY run_id HAVING max(landed_at) <= '2024-04-21 00:00:00')
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (run_id, query_rank, page, pos) DESC) = 1
