SELECT run_id, query_rank, page, query, status, if(status >= 400, 'http_error', 'bad_body') AS reason,
       count(*) OVER (PARTITION BY run_id) AS failed_pages,
       (SELECT count(*) FROM page_results AS r WHERE r.run_id = p.run_id AND r.state = 'read') AS lost_results
FROM page_states AS p
WHERE state = 'failed'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY query_rank, page) = 1
