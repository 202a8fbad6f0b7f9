SELECT entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS results, count(*) / (SELECT count(*) FROM page_results) AS share,
       min(fetched_at)::DATE AS first_day, max(fetched_at)::DATE AS last_day
FROM page_results, json_each(result) AS entry
GROUP BY 1, 2
