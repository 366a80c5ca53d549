-- The search without terms, which finds everything.
SELECT (position // 1000)::INT AS page, count(category)::INT AS category_count, count(product)::INT AS product_count,
       concat('{"categories":[', string_agg(category, ',' ORDER BY position),
              '],"products":[', string_agg(product, ',' ORDER BY position), ']}') AS document
FROM (
    SELECT row_number() OVER (ORDER BY id) - 1 AS position, to_json(name) AS category FROM category
    UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY id) - 1 AS position,
           json_object('categories', categories, 'id', id, 'name', name, 'price', price) AS product
    FROM {{_product_listing}}
    UNION ALL BY NAME
    SELECT 0 AS position
)
GROUP BY page
