SELECT coalesce(geo_level, 'all') AS geo_level, coalesce(period, 'all') AS month,
       count(*) AS postings, count(DISTINCT nullif(company, '')) AS companies
FROM (SELECT geo_level, coalesce(month, 'NaT') AS period, company FROM cleaned)
GROUP BY CUBE (geo_level, period)
