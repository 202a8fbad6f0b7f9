WITH observations AS (
    SELECT * FROM valid_hits QUALIFY row_number() OVER (PARTITION BY ad_id, run_id ORDER BY query_rank, page, pos) = 1
),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY run_id)
            - row_number() OVER (PARTITION BY ad_id, title, company, location, url, posted_at
                                 ORDER BY run_id) AS stretch
    FROM observations
),
versions AS (
    SELECT ad_id, title, company, location, url, posted_at, stretch,
           count(*) AS runs, min(run_id) AS first_run, arg_min(fetched_at, run_id) AS valid_from
    FROM stretches GROUP BY ALL
)
SELECT ad_id, row_number() OVER by_run AS version, title, company, location, url, posted_at, runs,
       valid_from, lead(valid_from) OVER by_run AS valid_to
FROM versions
WINDOW by_run AS (PARTITION BY ad_id ORDER BY first_run)
