WITH stored AS (SELECT ad_id, coalesce(month, 'NaT') AS old_month FROM cleaned),
fed AS (SELECT ad_id, coalesce(strftime(posted_at, '%Y-%m'), 'NaT') AS fed_month FROM last_valid_hits),
adverts AS (SELECT old_month, coalesce(fed_month, old_month) AS new_month FROM stored FULL JOIN fed USING (ad_id))
SELECT month, count(*) FILTER (old_month = month) AS rows_before, count(*) FILTER (old_month IS NULL) AS inserted,
       count(*) FILTER (old_month <> month) AS moved_in, count(*) FILTER (new_month <> month) AS moved_out,
       count(*) FILTER (new_month = month) AS rows_after
FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS month FROM adverts)
GROUP BY month
