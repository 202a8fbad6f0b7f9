-- New postings may get any unused id, so they have none here.
SELECT * FROM job_postings ANTI JOIN loadable_staged USING (ad_id)
UNION ALL
SELECT stored.id, 'board_it', ad_id, staged.title, staged.company, staged.location, staged.url, staged.posted_at,
       if(stored.id IS NULL, first(staged_at) OVER (PARTITION BY ad_id ORDER BY file_id, record_no), created_at)
FROM loadable_staged AS staged LEFT JOIN job_postings AS stored USING (ad_id)
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (file_id, record_no) DESC) = 1
