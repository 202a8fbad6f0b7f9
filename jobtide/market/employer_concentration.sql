WITH shares AS (
    SELECT city, company, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
    FROM cleaned WHERE geo_level = 'city' AND city <> '' AND company <> '' GROUP BY city, company
)
SELECT city, sum(n)::BIGINT AS postings, count(*) AS companies, sum(share * share) AS concentration,
       first(company ORDER BY n DESC, company) AS top_company, max(share) AS top_share
FROM shares GROUP BY city
