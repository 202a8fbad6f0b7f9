WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY ad_id ORDER BY fetched_at) + INTERVAL 72 HOUR AS after_gap
    FROM valid_hits
),
spells AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY ad_id ORDER BY fetched_at) AS spell FROM gaps)
SELECT ad_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT run_id) AS runs,
       min((page - 1) * 50 + pos + 1) AS best_position
FROM spells GROUP BY ad_id, spell
