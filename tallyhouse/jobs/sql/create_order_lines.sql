SELECT (SELECT coalesce(max(id), 0) FROM productinorder) + row_number() OVER (ORDER BY order_id, position) AS id,
       order_id, product_id, quantity::INT AS quantity
FROM {{_checked_orders}} JOIN {{_order_items}} USING (request_id)
WHERE message IS NULL
