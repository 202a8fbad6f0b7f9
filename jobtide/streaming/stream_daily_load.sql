SELECT * EXCLUDE (id) FROM job_postings ANTI JOIN loadable_hits USING (ad_id)
UNION ALL
SELECT 'board_it', ad_id, hit.title, hit.company, hit.location, hit.url, hit.posted_at,
       if(stored.id IS NULL, min(fetched_at) OVER (PARTITION BY ad_id), stored.created_at)
FROM loadable_hits AS hit LEFT JOIN job_postings AS stored USING (ad_id)
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (run_id, query_rank, page, pos) DESC) = 1
