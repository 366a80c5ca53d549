WITH line AS (SELECT * EXCLUDE (name) FROM {{order_line_facts}} WHERE status = 'COMPLETE'),
named AS (
    SELECT DISTINCT c.name, line.*
    FROM line JOIN productcategory k USING (product_id) JOIN category c ON c.id = k.category_id
)
SELECT level, name, month, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_value), 0) AS revenue,
       count(DISTINCT order_id) AS order_count
FROM (
    SELECT 'category_month' AS level, name, month, quantity, line_value, order_id FROM named
    UNION ALL SELECT 'category', name, '', quantity, line_value, order_id FROM named
    UNION ALL SELECT 'month', '', month, quantity, line_value, order_id FROM line
    UNION ALL SELECT 'total', '', '', quantity, line_value, order_id FROM line
)
GROUP BY level, name, month
