SELECT time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(6 * steps_back) AS window_start, query, count(*) AS hits,
       count(*) FILTER (NOT valid) AS invalid_rows, count(*) FILTER (invalid_date) AS invalid_dates,
       invalid_rows / hits AS reject_rate
FROM checked_hits, range(4) AS windows(steps_back)
GROUP BY window_start, query
