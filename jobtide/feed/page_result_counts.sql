SELECT run_id, query_rank, page, query, result_count, state FROM page_states
