WITH adverts AS (
    SELECT location, posted_at, created_at FROM job_postings ANTI JOIN last_valid_hits USING (ad_id)
    UNION ALL
    SELECT hit.location, hit.posted_at, if(stored.id IS NULL, first_seen, stored.created_at)
    FROM last_valid_hits AS hit LEFT JOIN job_postings AS stored USING (ad_id)
)
SELECT coalesce(posted_at, created_at::DATE) AS day, count(*) AS postings,
       count(*) FILTER (regexp_matches(location, '(?i)(^|[^\pL\pN_])(Rome|Roma|Lazio)($|[^\pL\pN_])'))
           AS regional_postings
FROM adverts WHERE coalesce(posted_at::TIMESTAMP, created_at) >= '2024-01-31 12:00:00'
GROUP BY day
