WITH RECURSIVE traits AS (
    SELECT ad_id, posted_at, nullif(split_part(split_part(trim(url, spaces), '?', 1), '#', 1), '') AS landing_page,
           nullif(lower(title), '') AS title, nullif(lower(company), '') AS company,
           nullif(lower(location), '') AS location
    FROM cleaned, trim_sets
),
links AS (
    SELECT a.ad_id AS one, b.ad_id AS other FROM traits AS a JOIN traits AS b USING (landing_page)
    UNION
    SELECT a.ad_id, b.ad_id FROM traits AS a JOIN traits AS b USING (title, company, location)
    WHERE abs(a.posted_at - b.posted_at) <= 30
),
reachable AS (
    SELECT ad_id AS origin, ad_id FROM traits
    UNION
    SELECT origin, other FROM reachable JOIN links ON one = ad_id
)
SELECT origin AS ad_id, min(traits.ad_id) AS vacancy_id, count(*) AS vacancy_postings, min(posted_at) AS first_posted
FROM reachable JOIN traits USING (ad_id)
GROUP BY origin
