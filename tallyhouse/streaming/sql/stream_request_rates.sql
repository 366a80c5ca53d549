SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, route, count(*) AS requests,
       count(DISTINCT caller) AS callers, count(*) - count(caller) AS anonymous
FROM {{_timely_requests}}
GROUP BY hour_start, route
