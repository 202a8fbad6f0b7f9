WITH kept AS (
    SELECT * FROM checked_records WHERE shape = 'pages'
    QUALIFY row_number() OVER (PARTITION BY run_id, raw_id ORDER BY query_rank, page, pos) = 1
),
void_runs AS (SELECT run_id FROM page_states WHERE state = 'failed' UNION SELECT run_id FROM kept WHERE too_long),
loaded AS (SELECT * FROM kept ANTI JOIN void_runs USING (run_id)),
latest AS (
    SELECT ad_id, company, posted_at FROM loaded WHERE valid
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (run_id, query_rank, page, pos) DESC) = 1
),
merged AS (
    SELECT * FROM latest
    UNION ALL SELECT ad_id, company, posted_at FROM job_postings ANTI JOIN latest USING (ad_id)
)
SELECT 'total_jobs' AS figure, count(*) AS value FROM merged
UNION ALL SELECT 'companies_distinct', count(DISTINCT nullif(trim(company, spaces), '')) FROM merged, trim_sets
UNION ALL SELECT 'jobs_last_30_days', count(*) FROM merged WHERE posted_at >= '2024-04-01'
UNION ALL SELECT 'jobs_last_7_days', count(*) FROM merged WHERE posted_at >= '2024-04-24'
UNION ALL SELECT strftime(posted_at, '%Y-%m'), count(*) FROM merged WHERE posted_at IS NOT NULL GROUP BY 1
UNION ALL SELECT 'void_runs', count(*) FROM void_runs
UNION ALL SELECT 'invalid_rows', count(*) FROM loaded WHERE NOT valid
UNION ALL SELECT 'invalid_dates', count(*) FROM loaded WHERE invalid_date
