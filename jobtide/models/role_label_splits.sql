SELECT ad_id, CASE WHEN role_family IS NULL THEN 'unlabelled' WHEN ad_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM job_postings LEFT JOIN role_labels USING (ad_id)
