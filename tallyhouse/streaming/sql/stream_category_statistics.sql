WITH line AS (
    SELECT l.name, quantity, l.status <> 'COMPLETE' AS is_new
    FROM {{_category_paths}} l JOIN {{order_state}} s USING (order_id)
    WHERE s.status = 'COMPLETE'
)
SELECT name, row_number() OVER (ORDER BY coalesce(sum(quantity), 0) DESC, name) AS position,
       coalesce(sum(quantity), 0)::BIGINT AS delivered,
       coalesce(sum(quantity) FILTER (is_new), 0)::BIGINT AS newly_delivered
FROM (SELECT DISTINCT name FROM category) LEFT JOIN line USING (name)
GROUP BY name
