SELECT row_number() OVER (ORDER BY sum(postings) DESC, preferred_name) AS rank,
       preferred_name AS employer, sum(postings)::BIGINT AS count
FROM (${company_alias_groups})
GROUP BY preferred_name
QUALIFY rank <= 15
