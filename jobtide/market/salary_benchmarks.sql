WITH mentions AS (
    SELECT country, query, run_id, query_rank, page, pos,
           CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN try_cast(id AS BIGINT) END AS ad_id,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(stated, '[0-9]+(\.[0-9]+)?')
                THEN try_cast(stated AS DOUBLE) END AS salary
    FROM (
        SELECT *, trim(result ->> '$.id', controls) AS id,
               result ->> '$.salary_min' AS stated, json_type(result, '$.salary_min') AS kind
        FROM (SELECT * EXCLUDE (results), unnest(results) AS result, unnest(range(len(results))) AS pos
              FROM parsed_pages), trim_sets
    )
),
salaries AS (
    SELECT country, ad_id, arg_max(salary, (run_id, query_rank, page, pos)) AS salary
    FROM mentions WHERE salary > 0 GROUP BY country, ad_id
)
SELECT country, query, count(*) AS ads, count(salary) AS with_salary, quantile_disc(salary, 0.25) AS p25_salary,
       quantile_disc(salary, 0.5) AS median_salary, quantile_disc(salary, 0.75) AS p75_salary
FROM (SELECT DISTINCT country, query, ad_id FROM mentions WHERE ad_id IS NOT NULL)
LEFT JOIN salaries USING (country, ad_id)
GROUP BY country, query
