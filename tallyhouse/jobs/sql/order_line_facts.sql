SELECT l.id AS line_id, l.order_id, l.product_id, p.name, l.quantity, o.status,
       strftime(o.date_created, '%Y-%m') AS month, p.price * l.quantity AS line_value
FROM productinorder l
JOIN product p ON p.id = l.product_id
JOIN store_order o ON o.id = l.order_id
