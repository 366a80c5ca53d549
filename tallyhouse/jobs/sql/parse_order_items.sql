SELECT request_id, position, product_id, quantity,
       CASE WHEN id_missing THEN 'missing' WHEN product_id IS NULL THEN 'invalid' ELSE 'ok' END AS id_state,
       CASE WHEN quantity_missing THEN 'missing' WHEN quantity IS NULL THEN 'invalid' ELSE 'ok' END AS quantity_state
FROM {{_order_items}}
