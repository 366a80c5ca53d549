WITH monthly AS (
    SELECT lower(e.courier_wallet) AS courier_wallet, strftime(date_created, '%Y-%m') AS month,
           count(*) FILTER (status = 'COMPLETE') AS delivered,
           coalesce(sum(e.amount // 5) FILTER (status = 'COMPLETE'), 0)::DECIMAL(38, 0) AS earned_wei,
           count(*) FILTER (status = 'PENDING') AS under_way,
           coalesce(sum(e.amount // 5) FILTER (status = 'PENDING'), 0)::DECIMAL(38, 0) AS expected_wei
    FROM store_order o JOIN escrow e ON e.order_id = o.id
    WHERE status IN ('COMPLETE', 'PENDING') AND e.courier_wallet IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(earned_wei) OVER (PARTITION BY courier_wallet ORDER BY month) AS earned_to_date FROM monthly
