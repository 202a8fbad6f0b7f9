WITH mentions AS (SELECT ad_id, skill, count(*) OVER (PARTITION BY skill) AS postings FROM posting_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together, a.postings AS postings_a, b.postings AS postings_b,
       count(*) * (SELECT count(*) FROM job_postings) / (a.postings * b.postings) AS lift
FROM mentions AS a JOIN mentions AS b ON a.ad_id = b.ad_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.postings, b.postings
