WITH o AS (
    SELECT * REPLACE (lower(email) AS email),
           nullif(date_created - lag(date_created) OVER (PARTITION BY lower(email) ORDER BY date_created), 0) AS gap
    FROM store_order
),
favourite AS (
    SELECT email, product_id
    FROM o JOIN productinorder l ON l.order_id = o.id
    GROUP BY email, product_id
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY coalesce(sum(quantity), 0) DESC, product_id) = 1
)
SELECT email, count(*) AS order_count, coalesce(sum(amount) FILTER (status = 'COMPLETE'), 0) AS spent,
       min(date_created) AS first_order, max(date_created) AS last_order,
       (max(last_order) OVER () - last_order)::INT AS recency_days, max(gap)::INT AS longest_gap_days,
       min(product_id) AS top_product_id
FROM o LEFT JOIN favourite USING (email)
GROUP BY email
