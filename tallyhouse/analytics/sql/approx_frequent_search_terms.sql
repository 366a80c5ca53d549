SELECT date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start, term,
       sum(count(*)) OVER (PARTITION BY week_start)::BIGINT AS week_searches, count(*) AS searches
FROM {{_search_terms}}
GROUP BY week_start, term
QUALIFY searches * 200 >= week_searches
