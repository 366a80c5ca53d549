WITH search AS MATERIALIZED (SELECT * FROM {{_search_terms}} WHERE caller IS NOT NULL),
credit AS (
    SELECT last(s.request_id ORDER BY s.ts, s.request_id) AS credited
    FROM api_request o
    JOIN search s ON s.caller = lower(o.email) AND (s.ts, s.request_id) < (o.ts, o.request_id)
    WHERE o.route = 'order' AND s.ts >= o.ts - INTERVAL 30 MINUTE
    GROUP BY o.request_id
)
SELECT term, count(DISTINCT request_id) AS searches, count(DISTINCT credited) AS converted,
       count(credited) AS order_requests, converted / searches AS conversion
FROM search LEFT JOIN credit ON credited = request_id
GROUP BY term
