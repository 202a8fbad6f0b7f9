WITH lags AS (
    SELECT strftime(created_at, '%Y-%m') AS load_month, created_at::DATE - posted_at AS days,
           cume_dist() OVER (PARTITION BY load_month, days >= 0 ORDER BY days) AS share_up_to_here
    FROM job_postings WHERE days IS NOT NULL
)
SELECT load_month, count(*) FILTER (days >= 0) AS postings, count(*) FILTER (days < 0) AS future_dated,
       count(*) FILTER (days > 7) AS over_7_days, avg(days) FILTER (days >= 0) AS mean_lag,
       min(days) FILTER (days >= 0 AND share_up_to_here >= 0.5) AS median_lag,
       min(days) FILTER (days >= 0 AND share_up_to_here >= 0.9) AS p90_lag
FROM lags GROUP BY load_month
