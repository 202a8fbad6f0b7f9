WITH cells AS (
    SELECT column_name, raw, trim(raw, spaces) AS value
    FROM job_postings UNPIVOT INCLUDE NULLS (raw FOR column_name IN (source, title, company, location, url)), trim_sets
)
SELECT names.column_name, count(cells.column_name) AS total_rows, total_rows - count(raw) AS null_rows,
       count(*) FILTER (value = '') AS blank_rows, count(*) FILTER (value <> '' AND value <> raw) AS padded_rows,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       count(DISTINCT nullif(lower(value), '')) AS distinct_ignoring_case, max(length(raw)) AS max_length
FROM unnest(['source', 'title', 'company', 'location', 'url']) AS names(column_name)
LEFT JOIN cells ON cells.column_name = names.column_name
GROUP BY names.column_name
