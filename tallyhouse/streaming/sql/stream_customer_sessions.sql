WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY caller ORDER BY ts) + INTERVAL 30 MINUTE AS starts
    FROM {{_timely_requests}}
)
SELECT caller AS email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (route = 'search') AS searches, count(*) FILTER (route = 'order') AS order_requests
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY caller ORDER BY ts) AS visit FROM marked)
WHERE caller IS NOT NULL
GROUP BY caller, visit
