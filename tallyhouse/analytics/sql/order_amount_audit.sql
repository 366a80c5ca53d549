SELECT * FROM (
    SELECT o.id AS order_id, CASE
        WHEN count(l.id) = 0 THEN 'no_lines'
        WHEN bool_or(p.id IS NULL) THEN 'unknown_product'
        WHEN bool_or(quantity IS NULL) THEN 'null_quantity'
        WHEN abs(o.amount - sum(price * quantity)) > 0.0001 + abs(o.amount) * 1e-9 THEN 'amount_differs'
    END AS finding, count(l.id) AS line_count, o.amount AS stored_amount,
    coalesce(sum(price * quantity), 0) AS computed_amount
    FROM store_order o
    LEFT JOIN productinorder l ON l.order_id = o.id
    LEFT JOIN product p ON p.id = l.product_id
    GROUP BY o.id, o.amount
)
WHERE finding IS NOT NULL
