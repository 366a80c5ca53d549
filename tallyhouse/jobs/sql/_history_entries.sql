WITH entry AS (
    SELECT l.order_id, row_number() OVER (PARTITION BY l.order_id ORDER BY p.id) AS position, p.*, l.quantity
    FROM productinorder l JOIN {{_product_listing}} p ON p.id = l.product_id
    WHERE l.id IN (SELECT min(id) FROM productinorder GROUP BY order_id, product_id)
)
SELECT o.id AS order_id, coalesce(position, 0)::INT AS position, email, status, amount AS order_price,
       strftime(date_created, '%Y-%m-%dT00:00:00Z') AS created, name, price, quantity, categories
FROM store_order o LEFT JOIN entry ON entry.order_id = o.id
