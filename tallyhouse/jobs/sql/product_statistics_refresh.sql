WITH line AS (
    SELECT l.product_id, l.quantity, s.status, false AS is_new, s.status <> o.status AS changed
    FROM productinorder l
    JOIN store_order o ON o.id = l.order_id
    JOIN {{order_state}} s ON s.order_id = o.id
    UNION ALL
    SELECT product_id, quantity, 'CREATED', true, false FROM {{create_order_lines}}
)
SELECT p.name,
       coalesce(sum(quantity) FILTER (status = 'COMPLETE'), 0)::BIGINT AS sold,
       coalesce(sum(quantity) FILTER (status <> 'COMPLETE'), 0)::BIGINT AS waiting,
       coalesce(sum(quantity) FILTER (is_new), 0)::BIGINT AS units_ordered,
       coalesce(sum(quantity) FILTER (changed AND status = 'COMPLETE'), 0)::BIGINT AS units_delivered
FROM line
JOIN product p ON p.id = line.product_id
GROUP BY p.name
HAVING sold > 0 OR waiting > 0
