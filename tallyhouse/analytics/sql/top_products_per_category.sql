SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY sold DESC, product_id)::INT AS position,
       product_id, name, sold, sold / sum(sold) OVER (PARTITION BY category_id) AS share
FROM (SELECT DISTINCT category_id, product_id FROM productcategory WHERE category_id IN (SELECT id FROM category))
JOIN {{_sold_products}} USING (product_id)
WHERE sold > 0
QUALIFY position <= 10
