SELECT file_id, record_no, field_count, id, title, company, location, created, redirect_url
FROM staged_fields
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY record_no) <= 5
