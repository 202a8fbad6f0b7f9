WITH raw_ids AS (
    SELECT 'pages' AS origin, id FROM page_results
    UNION ALL SELECT 'hits', id FROM search_hits
    UNION ALL SELECT 'staging', id FROM staged_fields
),
named AS (
    SELECT origin, try_cast(regexp_extract(trim(id, controls), '^[+-]?[0-9]+$') AS BIGINT) AS ad_id
    FROM raw_ids, trim_sets
    UNION ALL SELECT 'table', ad_id FROM job_postings
),
adverts AS (
    SELECT ad_id, bool_or(origin = 'pages') AS in_pages, bool_or(origin = 'hits') AS in_hits,
           bool_or(origin = 'staging') AS in_staging, bool_or(origin = 'table') AS in_table
    FROM named WHERE ad_id IS NOT NULL GROUP BY ad_id
)
SELECT in_pages, in_hits, in_staging, in_table, count(*) AS ads, min(ad_id) AS lowest_ad_id FROM adverts GROUP BY ALL
