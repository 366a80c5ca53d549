SELECT l.id AS line_id, l.order_id, c.name, l.quantity, o.status
FROM category c
JOIN productcategory k ON k.category_id = c.id
JOIN productinorder l ON l.product_id = k.product_id
JOIN store_order o ON o.id = l.order_id
