SELECT p.*, ARRAY(
    SELECT c.name FROM category c
    WHERE c.id IN (SELECT category_id FROM productcategory WHERE product_id = p.id)
    ORDER BY c.id
) AS categories
FROM product p
