WITH adverts AS (
    SELECT ad_id, max(day) - min(day) AS days,
           min(day) BETWEEN min(min(day)) OVER () + 1 AND max(max(day)) OVER () - 14 AS observable
    FROM valid_hits GROUP BY ad_id
)
SELECT ad_id, if(observable, if(ad_id % 5 = 0, 'test', 'train'), 'open') AS split,
       if(observable, days >= 14, NULL) AS long_listed
FROM adverts
