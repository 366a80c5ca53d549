SELECT p.id AS product_id, p.name, max(o.date_created) AS last_ordered,
       ((SELECT max(date_created) FROM store_order) - max(o.date_created))::INT AS idle_days,
       coalesce(sum(l.quantity), 0)::BIGINT AS units
FROM product p LEFT JOIN (productinorder l JOIN store_order o ON o.id = l.order_id) ON l.product_id = p.id
GROUP BY p.id, p.name
HAVING last_ordered IS NULL OR last_ordered <= (SELECT max(date_created) FROM store_order) - 90
