WITH found AS (SELECT query, ad_id, count(*) OVER (PARTITION BY ad_id) AS terms FROM valid_hits GROUP BY query, ad_id),
terms AS (SELECT query, list(ad_id) AS ads, count(*) FILTER (terms = 1) AS exclusive FROM found GROUP BY query)
SELECT a.query AS query_a, b.query AS query_b, len(a.ads) AS ads_a, len(b.ads) AS ads_b,
       len(list_intersect(a.ads, b.ads)) AS shared, shared / (ads_a + ads_b - shared) AS jaccard,
       a.exclusive AS exclusive_a, b.exclusive AS exclusive_b
FROM terms AS a JOIN terms AS b ON a.query < b.query
