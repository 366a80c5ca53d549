SELECT k.product_id, k.category_id, strip_accents(lower(p.name)) AS product_name,
       strip_accents(lower(c.name)) AS category_name
FROM productcategory k
JOIN product p ON p.id = k.product_id
JOIN category c ON c.id = k.category_id
