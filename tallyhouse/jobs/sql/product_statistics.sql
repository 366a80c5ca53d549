SELECT p.name,
       coalesce(sum(l.quantity) FILTER (o.status = 'COMPLETE'), 0)::BIGINT AS sold,
       coalesce(sum(l.quantity) FILTER (o.status <> 'COMPLETE'), 0)::BIGINT AS waiting
FROM product p
JOIN productinorder l ON l.product_id = p.id
JOIN store_order o ON o.id = l.order_id
GROUP BY p.name
HAVING sold > 0 OR waiting > 0
