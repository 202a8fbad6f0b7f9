SELECT coalesce(source, '') AS source, ad_id, title, company, location, coalesce(url, '') AS url, posted_at, created_at,
       city AS city_raw, province AS province_raw, city, province, geo_level, coalesce(month, 'NaT') AS month
FROM cleaned
