SELECT file_id, count(record_no) AS records, count(*) FILTER (valid) AS accepted,
       count(*) FILTER (NOT valid) AS invalid_rows, count(*) FILTER (valid AND created = '') AS blank_dates,
       count(*) FILTER (invalid_date) AS invalid_dates
FROM (SELECT DISTINCT file_id FROM staging_records) LEFT JOIN checked_staged USING (file_id)
GROUP BY file_id
