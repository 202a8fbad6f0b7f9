SELECT coalesce(period, 'all') AS month, count(*) AS postings,
       count(DISTINCT nullif(company, '')) AS companies, count(DISTINCT nullif(title, '')) AS titles
FROM (SELECT company, title, coalesce(month, 'NaT') AS period FROM cleaned)
GROUP BY ROLLUP (period)
