WITH listings AS (SELECT DISTINCT ad_id, day, dense_rank() OVER (ORDER BY day) AS day_no FROM valid_hits),
traced AS (
    SELECT *, day_no - lag(day_no) OVER advert AS since_last, lead(day_no) OVER advert - day_no AS until_next
    FROM listings WINDOW advert AS (PARTITION BY ad_id ORDER BY day_no)
)
SELECT day, count(*) AS listed, count(*) FILTER (since_last IS NULL) AS new_ads,
       count(*) FILTER (since_last = 1) AS continuing, count(*) FILTER (since_last > 1) AS returned,
       lag(count(*) FILTER (until_next IS DISTINCT FROM 1), 1, 0) OVER (ORDER BY day) AS dropped
FROM traced GROUP BY day
