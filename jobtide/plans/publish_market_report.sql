WITH ranked AS (
    SELECT section, label, count(*) AS value
    FROM (
        SELECT 'cities' AS section, city AS label FROM cleaned WHERE geo_level = 'city'
        UNION ALL SELECT 'companies', company FROM cleaned WHERE company <> ''
        UNION ALL SELECT 'titles', title FROM cleaned
    )
    GROUP BY section, label
    QUALIFY row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, label) <= 15
),
recent AS (
    SELECT strftime(effective_at, '%Y-%m-%d') AS day, in_focus_region
    FROM cleaned WHERE effective_at >= '2024-01-01 12:00:00'
)
SELECT * FROM ranked
UNION ALL SELECT 'months', month, count(*) FROM cleaned WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT 'trend', day, count(*) FROM recent GROUP BY day
UNION ALL SELECT 'regional_trend', day, count(*) FROM recent WHERE in_focus_region GROUP BY day
UNION ALL SELECT 'summary', 'total_jobs', count(*) FROM cleaned
UNION ALL SELECT 'summary', 'companies_distinct', count(DISTINCT nullif(company, '')) FROM cleaned
UNION ALL SELECT 'summary', 'jobs_last_30_days', count(*) FROM cleaned WHERE posted_at >= '2024-03-02'
UNION ALL SELECT 'summary', 'jobs_last_7_days', count(*) FROM cleaned WHERE posted_at >= '2024-03-25'
