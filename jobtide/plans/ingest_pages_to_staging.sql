WITH kept AS (
    SELECT * FROM page_results
    WHERE state = 'read' AND run_id NOT IN (SELECT run_id FROM page_states WHERE state = 'failed')
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY query_rank, page, pos) = 1
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY query_rank, page, pos) AS record_no,
       nullif(id, '') AS id, nullif(title, '') AS title, nullif(company, '') AS company,
       nullif(location, '') AS location, nullif(created, '') AS created, nullif(redirect_url, '') AS redirect_url
FROM kept
