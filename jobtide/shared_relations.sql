-- The loader's and the reports' rules, restated for DuckDB. Each query's own file continues from here.
WITH
trim_sets AS NOT MATERIALIZED (
    SELECT
        array_to_string(list_transform(range(33), lambda code: chr(code::INT)), '') AS controls,
        array_to_string(list_transform(
            range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288],
            lambda code: chr(code::INT)), '') AS spaces
),

-- The stored postings, as the reports see them.
stripped_postings AS (
    SELECT source, ad_id, url, posted_at, created_at,
           trim(coalesce(title, ''), spaces) AS title,
           trim(coalesce(company, ''), spaces) AS company,
           trim(coalesce(location, ''), spaces) AS location,
           trim(split_part(coalesce(job_postings.location, ''), ',', 1), spaces) AS city,
           trim(regexp_extract(coalesce(job_postings.location, ''), '(?s),(.*)', 1), spaces) AS province
    FROM job_postings, trim_sets
),
cleaned AS (
    SELECT *,
           CASE WHEN lower(province) LIKE 'provincia di %' THEN 'province'
                WHEN lower(city) LIKE 'italia%' THEN 'country'
                ELSE 'city' END AS geo_level,
           strftime(posted_at, '%Y-%m') AS month,
           coalesce(posted_at::TIMESTAMP, created_at) AS effective_at,
           regexp_matches(location, '(?i)(^|[^\pL\pN_])(Rome|Roma|Lazio)($|[^\pL\pN_])') AS in_focus_region
    FROM stripped_postings
),

-- Where a term of either word list stands in a text with no letter, digit or underscore next to it.
term_matches AS (
    SELECT DISTINCT word_list, label, text
    FROM (
        SELECT *, unnest(range(1, length(text) + 1)) AS i
        FROM (SELECT 'skills' AS word_list, title AS text FROM job_postings
              UNION SELECT 'regions', location FROM job_postings
              UNION SELECT 'regions', trim(location, controls) FROM search_hits, trim_sets)
        JOIN (SELECT 'skills' AS word_list, skill AS label, term FROM skill_terms
              UNION SELECT 'regions', region_name, term FROM region_terms) USING (word_list)
        WHERE term <> '' AND contains(lower(text), lower(term))
    )
    WHERE lower(substr(text, i, length(term))) = lower(term)
      AND NOT regexp_matches(text[i - 1] || text[i + length(term)], '[\pL\pN_]')
),
posting_skills AS (
    SELECT ad_id, posted_at, label AS skill FROM job_postings JOIN term_matches ON text = title AND word_list = 'skills'
),

-- The landed responses, once each. A failed page has null results.
parsed_pages AS (
    SELECT * EXCLUDE (body),
           CASE WHEN status < 400 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$.results[*]') END
           END AS results
    FROM (SELECT DISTINCT * FROM search_pages)
),
page_states AS (
    SELECT *, len(results) AS result_count,
           CASE WHEN page > 300
                  OR page > min(page) FILTER (len(results) = 0) OVER (PARTITION BY run_id, query_rank) THEN 'ignored'
                WHEN results IS NULL THEN 'failed'
                WHEN len(results) = 0 THEN 'end'
                ELSE 'read' END AS state
    FROM parsed_pages
),
page_results AS (
    SELECT *, result ->> '$.id' AS id, result ->> '$.title' AS title,
           result ->> '$.company.display_name' AS company, result ->> '$.location.display_name' AS location,
           result ->> '$.created' AS created, result ->> '$.redirect_url' AS redirect_url
    FROM (
        SELECT run_id, query_rank, page, query, fetched_at, state,
               unnest(results) AS result, unnest(range(len(results))) AS pos
        FROM page_states
    )
),

-- The staged records, once each and without headers, split into fields.
staged_fields AS (
    SELECT * EXCLUDE (fields), len(fields) AS field_count,
           fields[1] AS id, fields[2] AS title, fields[3] AS company,
           fields[4] AS location, fields[5] AS created, fields[6] AS redirect_url
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
        FROM (SELECT DISTINCT * FROM staging_records WHERE record_no <> 0)
    )
),

-- The raw records of all three shapes, trimmed, typed and judged by the same rules.
raw_records AS NOT MATERIALIZED (
    SELECT DISTINCT 'hits' AS shape, * FROM search_hits
    UNION ALL BY NAME SELECT 'staged' AS shape, * FROM staged_fields
    UNION ALL BY NAME SELECT 'pages' AS shape, * EXCLUDE (result, state) FROM page_results WHERE state = 'read'
),
trimmed_records AS NOT MATERIALIZED (
    SELECT raw_records.* EXCLUDE (id, title, company, location, created, redirect_url),
           raw_records.id AS raw_id,
           trim(coalesce(id, ''), controls) AS id,
           trim(coalesce(title, ''), controls) AS title,
           trim(coalesce(company, ''), controls) AS company,
           trim(coalesce(location, ''), controls) AS location,
           trim(coalesce(created, ''), controls) AS created,
           trim(coalesce(redirect_url, ''), controls) AS url
    FROM raw_records, trim_sets
),
checked_records AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END AS ad_id,
           CASE WHEN regexp_full_match(created, '(?i)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{0,9})?)?'
                    || '(Z|[+-]((0\d|1[0-7])(:[0-5]\d(:[0-5]\d)?)?|18(:00(:00)?)?))')
                THEN try_cast(left(created, 10) AS DATE) END AS posted_at,
           ad_id IS NOT NULL AND title <> '' AND location <> '' AND url <> '' AS valid,
           valid AND created <> '' AND posted_at IS NULL AS invalid_date,
           valid AND (greatest(length(title), length(company), length(location)) > 255
                      OR strlen(url) > 65535) AS too_long
    FROM trimmed_records
),
checked_hits AS (SELECT * FROM checked_records WHERE shape = 'hits'),
valid_hits AS (SELECT *, fetched_at::DATE AS day FROM checked_hits WHERE valid),
first_hits AS (
    SELECT * FROM checked_hits
    QUALIFY row_number() OVER (PARTITION BY run_id, raw_id ORDER BY query_rank, page, pos) = 1
),
loadable_hits AS (SELECT * FROM first_hits WHERE valid QUALIFY NOT bool_or(too_long) OVER (PARTITION BY run_id)),
last_valid_hits AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY ad_id) AS first_seen FROM valid_hits
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (run_id, query_rank, page, pos) DESC) = 1
),
checked_staged AS (SELECT * FROM checked_records WHERE shape = 'staged'),
loadable_staged AS (SELECT * FROM checked_staged WHERE valid QUALIFY NOT bool_or(too_long) OVER (PARTITION BY file_id))
