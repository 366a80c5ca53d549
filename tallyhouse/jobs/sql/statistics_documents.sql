WITH entry AS (
    SELECT 'product' AS report, row_number() OVER (ORDER BY name) AS position, name,
           json_object('name', name, 'sold', sold, 'waiting', waiting) AS shown
    FROM {{product_statistics}}
    UNION ALL
    SELECT 'category', position, name, to_json(name) FROM {{category_statistics}}
    UNION ALL
    SELECT unnest(['product', 'category']), 1, NULL, NULL
)
SELECT report, ((position - 1) // 1000)::INT AS page, count(name)::INT AS entries,
       arg_min(name, position) AS first_name, arg_max(name, position) AS last_name,
       concat('{"statistics":[', string_agg(shown, ',' ORDER BY position), ']}') AS document
FROM entry
GROUP BY report, page
