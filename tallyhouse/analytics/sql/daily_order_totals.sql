WITH calendar AS (
    SELECT unnest(generate_series(min(date_created), max(date_created), INTERVAL 1 DAY))::DATE AS order_date
    FROM store_order
),
daily AS (
    SELECT order_date, count(id) AS order_count, count(DISTINCT lower(email)) AS customer_count,
           coalesce(sum(o.amount), 0) AS amount,
           coalesce(sum(o.amount) FILTER (status = 'COMPLETE'), 0) AS completed_amount
    FROM calendar LEFT JOIN store_order o ON date_created = order_date
    GROUP BY order_date
)
SELECT *, sum(amount) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS amount_7d FROM daily
