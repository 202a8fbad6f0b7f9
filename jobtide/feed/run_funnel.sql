WITH delivery AS (
    SELECT run_id, count(*) AS delivered, count(DISTINCT (query_rank, page, pos)) AS hits
    FROM search_hits GROUP BY run_id
),
kept AS (
    SELECT run_id, count(*) AS unique_postings, count(*) FILTER (NOT valid) AS invalid_rows,
           count(*) FILTER (invalid_date) AS invalid_dates, count(DISTINCT ad_id) FILTER (valid) AS ads
    FROM first_hits GROUP BY run_id
),
shadowed AS (SELECT run_id, ad_id FROM valid_hits EXCEPT SELECT run_id, ad_id FROM first_hits WHERE valid)
SELECT *, (SELECT count(*) FROM shadowed WHERE shadowed.run_id = kept.run_id) AS shadowed_ads
FROM delivery JOIN kept USING (run_id)
