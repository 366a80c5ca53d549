WITH item AS (
    SELECT i.*, p.price * i.quantity AS value, CASE
        WHEN id_missing THEN 'Product id is missing'
        WHEN quantity_missing THEN 'Product quantity is missing'
        WHEN NOT id_positive THEN 'Invalid product id'
        WHEN coalesce(quantity, 0) NOT BETWEEN 1 AND 2147483647 THEN 'Invalid product quantity'
        WHEN p.id IS NULL THEN 'Invalid product'
    END || ' for request number ' || position || '.' AS fault
    FROM {{_order_items}} i LEFT JOIN product p ON p.id = i.product_id
),
basket AS (
    SELECT request_id, arg_min(fault, position) AS fault, count(*) AS line_count, sum(quantity) AS units,
           list_reduce(list(value ORDER BY position), lambda so_far, next: so_far + next) AS total
    FROM item GROUP BY request_id
),
checked AS (
    SELECT request_id, ts, line_count, units, total, '0x' || lower(right(texts['address'], 40)) AS wallet, CASE
        WHEN line_count IS NULL THEN 'Field requests is missing.'
        WHEN fault IS NOT NULL THEN fault
        WHEN coalesce((doc -> 'address')::VARCHAR, '""') = '""' THEN 'Field address is missing.'
        WHEN NOT regexp_full_match(coalesce(texts['address'], ''), '(?i)(0x)?[0-9a-f]{40}') THEN 'Invalid address.'
    END AS message
    FROM {{_requests}} LEFT JOIN basket USING (request_id)
    WHERE route = 'order' AND email IS NOT NULL
)
SELECT *, (SELECT coalesce(max(id), 0) FROM store_order) + row_number() OVER (ORDER BY ts, request_id) AS order_id
FROM checked WHERE message IS NULL
UNION ALL BY NAME
SELECT request_id, message FROM checked WHERE message IS NOT NULL
