WITH shown AS (
    SELECT order_id, email, count(name) AS entries, json_object(
        'products', coalesce(
            list({'categories': categories, 'name': name, 'price': price, 'quantity': quantity} ORDER BY position)
            FILTER (position > 0), []),
        'price', order_price, 'status', status, 'timestamp', created
    ) AS entry
    FROM {{_history_entries}}
    GROUP BY order_id, email, order_price, status, created
)
SELECT smallest AS email, page, count(*)::INT AS order_count, min(order_id) AS first_order_id,
       sum(entries)::BIGINT AS product_entries,
       '{"orders":[' || string_agg(entry, ',' ORDER BY order_id) || ']}' AS document
FROM (
    SELECT *, min(email) OVER customer AS smallest,
           ((row_number() OVER (customer ORDER BY order_id) - 1) // 1000)::INT AS page
    FROM shown
    WINDOW customer AS (PARTITION BY strip_accents(lower(email)))
)
GROUP BY smallest, page
