SELECT label AS region_name, ad_id, title, location, fetched_at
FROM valid_hits
ANTI JOIN job_postings USING (ad_id)
JOIN term_matches ON text = location AND word_list = 'regions'
