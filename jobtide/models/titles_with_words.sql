SELECT lower(title) AS title, count(*) AS postings FROM cleaned WHERE regexp_matches(title, '[\pL\pN]') GROUP BY 1
