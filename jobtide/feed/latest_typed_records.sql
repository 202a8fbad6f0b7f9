SELECT file_id, ad_id, record_no, 'board_it' AS source, title, company, location, url, posted_at,
       count(*) OVER (PARTITION BY file_id, ad_id) - 1 AS superseded
FROM checked_staged WHERE valid
QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, ad_id)
