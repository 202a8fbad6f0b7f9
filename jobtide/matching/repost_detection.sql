WITH gaps AS (
    SELECT ad_id, posted_at, [lower(title), lower(company), lower(location)] AS wording,
           lag(ad_id) OVER same AS previous_ad_id, posted_at - lag(posted_at) OVER same AS gap_days
    FROM cleaned WHERE title <> '' AND company <> '' AND location <> '' AND posted_at IS NOT NULL
    WINDOW same AS (PARTITION BY lower(title), lower(company), lower(location) ORDER BY posted_at, ad_id)
),
chains AS (
    SELECT *, count(*) FILTER (gap_days > 30) OVER (PARTITION BY wording ORDER BY posted_at, ad_id) AS chain_no
    FROM gaps
)
SELECT ad_id, previous_ad_id, gap_days, first(ad_id) OVER links AS original_ad_id,
       row_number() OVER links - 1 AS repost_no
FROM chains
WINDOW links AS (PARTITION BY wording, chain_no ORDER BY posted_at, ad_id)
QUALIFY repost_no > 0
