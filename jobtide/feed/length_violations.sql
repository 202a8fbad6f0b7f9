SELECT * FROM (
    SELECT run_id, query_rank, page, pos, unnest(['title', 'company', 'location', 'url']) AS field, ad_id,
           unnest([length(title), length(company), length(location), strlen(url)]) AS size,
           unnest([255, 255, 255, 65535])::BIGINT AS max_size
    FROM first_hits WHERE valid
)
WHERE size > max_size
