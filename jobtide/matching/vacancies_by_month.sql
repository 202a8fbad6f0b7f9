SELECT strftime(first_posted, '%Y-%m') AS month, count(DISTINCT vacancy_id) AS vacancies, count(*) AS postings,
       count(DISTINCT vacancy_id) FILTER (ad_id <> vacancy_id) AS readvertised
FROM (${duplicate_vacancy_groups})
WHERE first_posted IS NOT NULL
GROUP BY month
