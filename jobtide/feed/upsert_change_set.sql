WITH compared AS (
    SELECT ad_id, run_id, stored.id IS NULL AS is_new, concat_ws(',',
           CASE WHEN hit.title IS DISTINCT FROM stored.title THEN 'title' END,
           CASE WHEN hit.company IS DISTINCT FROM stored.company THEN 'company' END,
           CASE WHEN hit.location IS DISTINCT FROM stored.location THEN 'location' END,
           CASE WHEN hit.url IS DISTINCT FROM stored.url THEN 'url' END,
           CASE WHEN hit.posted_at IS DISTINCT FROM stored.posted_at THEN 'posted_at' END) AS differing
    FROM last_valid_hits AS hit LEFT JOIN job_postings AS stored USING (ad_id)
)
SELECT ad_id, run_id, CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS action,
       if(is_new, '', differing) AS changed_fields
FROM compared
