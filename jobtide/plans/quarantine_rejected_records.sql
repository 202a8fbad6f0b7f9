SELECT file_id, record_no,
       CASE WHEN field_count < 6 THEN 'too_few_fields'
            WHEN '' IN (id, title, location, url) THEN 'missing_required'
            ELSE 'bad_id' END AS reason,
       csv_text
FROM checked_staged WHERE NOT valid
