SELECT run_id, query_rank, page, pos, query, id, title, company, location, created, redirect_url
FROM page_results WHERE state = 'read'
