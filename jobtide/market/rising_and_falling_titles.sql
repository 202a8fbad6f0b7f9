WITH changes AS (
    SELECT lower(title) AS title,
           count(*) FILTER (posted_at BETWEEN '2024-03-02' AND '2024-03-31') AS recent,
           count(*) FILTER (posted_at BETWEEN '2024-02-01' AND '2024-03-01') AS earlier,
           recent - earlier AS change
    FROM cleaned WHERE title <> '' GROUP BY 1
)
SELECT if(change > 0, 'rising', 'falling') AS direction,
       row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, title) AS rank, *
FROM changes WHERE change <> 0
QUALIFY rank <= 15
