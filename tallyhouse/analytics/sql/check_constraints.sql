WITH every_row(table_name, id, has_null, longest) AS (
    SELECT 'product', id, id IS NULL OR name IS NULL OR price IS NULL, length(name) FROM product
    UNION ALL SELECT 'category', id, id IS NULL OR name IS NULL, length(name) FROM category
    UNION ALL SELECT 'productcategory', id, id IS NULL OR product_id IS NULL OR category_id IS NULL, 0
    FROM productcategory
    UNION ALL SELECT 'store_order', id,
        id IS NULL OR amount IS NULL OR status IS NULL OR date_created IS NULL OR email IS NULL,
        greatest(length(status), length(email), length(address))
    FROM store_order
    UNION ALL SELECT 'productinorder', id, id IS NULL OR product_id IS NULL OR order_id IS NULL, 0 FROM productinorder
    UNION ALL SELECT 'app_user', id, id IS NULL OR forename IS NULL OR surname IS NULL OR email IS NULL,
        greatest(length(forename), length(surname), length(email))
    FROM app_user
    UNION ALL SELECT 'userrole', id, id IS NULL OR user_id IS NULL OR role_code IS NULL, 0 FROM userrole
),
audited(table_name, has_text) AS (
    VALUES ('product', true), ('category', true), ('productcategory', false), ('store_order', true),
           ('productinorder', false), ('app_user', true), ('userrole', false)
),
listed AS (SELECT * FROM audited LEFT JOIN every_row USING (table_name))
SELECT table_name, 'key' AS rule, count(has_null) - count(DISTINCT id) AS violations FROM listed GROUP BY 1
UNION ALL SELECT table_name, 'not_null', count(*) FILTER (has_null) FROM listed GROUP BY 1
UNION ALL SELECT table_name, 'length', count(*) FILTER (longest > 256) FROM listed WHERE has_text GROUP BY 1
UNION ALL SELECT 'product', 'unique', count(name) - count(DISTINCT strip_accents(lower(name))) FROM product
UNION ALL SELECT 'app_user', 'unique', count(email) - count(DISTINCT strip_accents(lower(email))) FROM app_user
UNION ALL SELECT 'productcategory', 'product_id', count(product_id)
FROM productcategory ANTI JOIN product p ON p.id = product_id
UNION ALL SELECT 'productcategory', 'category_id', count(category_id)
FROM productcategory ANTI JOIN category c ON c.id = category_id
UNION ALL SELECT 'productinorder', 'product_id', count(product_id)
FROM productinorder ANTI JOIN product p ON p.id = product_id
UNION ALL SELECT 'productinorder', 'order_id', count(order_id)
FROM productinorder ANTI JOIN store_order o ON o.id = order_id
UNION ALL SELECT 'userrole', 'user_id', count(user_id) FROM userrole ANTI JOIN app_user u ON u.id = user_id
UNION ALL SELECT 'userrole', 'role_code', count(*) FROM userrole WHERE role_code NOT IN (1, 2, 3)
