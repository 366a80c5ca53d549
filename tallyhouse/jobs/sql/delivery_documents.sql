SELECT (position // 1000)::INT AS page, count(shown)::INT AS order_count,
       concat('{"orders":[', string_agg(shown, ',' ORDER BY position), ']}') AS document
FROM (
    SELECT row_number() OVER (ORDER BY id) - 1 AS position, json_object('id', id, 'email', email) AS shown
    FROM {{orders_to_deliver}}
    UNION ALL
    SELECT 0, NULL
)
GROUP BY page
