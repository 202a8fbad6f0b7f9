SELECT date_trunc('hour', fetched_at) AS hour_start, country, count(*) AS pages,
       count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status < 400 AND result_count IS NULL) AS bad_bodies,
       coalesce(sum(result_count), 0)::BIGINT AS results,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_pages
FROM page_states GROUP BY hour_start, country
