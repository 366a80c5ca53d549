WITH RECURSIVE held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count
    FROM (SELECT DISTINCT order_id, product_id FROM productinorder)
),
seeded AS MATERIALIZED (
    SELECT *, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0) AS start
    FROM (
        SELECT DISTINCT product_id, product_id IN (
            SELECT k.product_id FROM productcategory k JOIN category c ON c.id = k.category_id WHERE name = 'Garden'
        ) AS is_seed
        FROM held
    )
),
walk(step, product_id, score) AS (
    SELECT 0, product_id, start FROM seeded
    UNION ALL
    SELECT step + 1, product_id, 0.85 * sum(received) + 0.15 * start
    FROM (
        SELECT step, product_id, avg(score / order_count) OVER (PARTITION BY order_id) AS received
        FROM walk JOIN held USING (product_id)
        WHERE step < 15
    )
    JOIN seeded USING (product_id)
    GROUP BY step, product_id, start
)
SELECT product_id, is_seed, score FROM walk JOIN seeded USING (product_id) WHERE step = 15
