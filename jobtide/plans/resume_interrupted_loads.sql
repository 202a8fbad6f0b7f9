WITH named AS (
    SELECT file_id, file_id = min(file_id) OVER (PARTITION BY ad_id)
           AND ad_id NOT IN (SELECT ad_id FROM job_postings) AS is_new
    FROM (SELECT DISTINCT file_id, ad_id FROM loadable_staged)
),
files AS (
    SELECT file_id, if(file_id IN (SELECT file_id FROM checked_staged WHERE too_long),
                       'rolled_back', 'committed') AS outcome,
           count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS matched
    FROM (SELECT DISTINCT file_id FROM staging_records) LEFT JOIN named USING (file_id)
    GROUP BY file_id
)
SELECT *, ((SELECT count(*) FROM job_postings) + sum(inserted) OVER (ORDER BY file_id))::BIGINT AS table_rows FROM files
