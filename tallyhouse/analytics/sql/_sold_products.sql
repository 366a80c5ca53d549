SELECT product_id, name, sum(quantity)::BIGINT AS sold
FROM {{order_line_facts}}
WHERE status = 'COMPLETE'
GROUP BY product_id, name
