WITH last_files AS (SELECT ad_id, max(file_id) AS file_id FROM loadable_staged GROUP BY ad_id),
files AS (
    SELECT file_id, if(count(*) FILTER (too_long) > 0, 'rolled_back', 'committed') AS outcome,
           count(*) FILTER (NOT valid) AS invalid_rows, count(*) FILTER (csv_text = '') AS blank_lines
    FROM (SELECT DISTINCT file_id FROM staging_records) LEFT JOIN checked_staged USING (file_id)
    GROUP BY file_id
)
SELECT *, (SELECT count(*) FROM last_files WHERE last_files.file_id = files.file_id) AS current_postings,
       (SELECT count(*) FROM job_postings ANTI JOIN last_files USING (ad_id))
           + (SELECT count(*) FROM last_files) AS total_jobs
FROM files
