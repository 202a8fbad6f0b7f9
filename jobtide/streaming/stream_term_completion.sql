WITH seen AS (
    SELECT *, min(page) FILTER (result_count = 0) OVER (PARTITION BY run_id, query_rank) AS end_page
    FROM page_states WHERE page BETWEEN 1 AND 300
)
SELECT run_id, query_rank, end_page, count(*) AS pages_received, coalesce(sum(result_count), 0)::BIGINT AS results,
       CASE WHEN count(result_count) < count(*) THEN 'failed'
            WHEN count(*) = coalesce(end_page, 300) THEN 'complete'
            ELSE 'open' END AS state
FROM seen WHERE page <= coalesce(end_page, 300)
GROUP BY run_id, query_rank, end_page
