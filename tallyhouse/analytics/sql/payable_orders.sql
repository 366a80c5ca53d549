WITH RECURSIVE tx AS {{_transactions}},
queue AS MATERIALIZED (
    SELECT o.id, lower(customer_wallet) AS wallet, o.amount AS price, e.amount AS wei,
           row_number() OVER (PARTITION BY wallet ORDER BY date_created, o.id) AS turn
    FROM store_order o JOIN escrow e ON e.order_id = o.id
    WHERE status = 'CREATED' AND NOT paid
),
walk(wallet, turn, order_id, payable, funds) AS (
    SELECT wallet, 0::BIGINT, NULL::BIGINT, false,
           (SELECT coalesce(sum(tx.wei), 0) FROM tx WHERE receiver = wallet)
           - (SELECT coalesce(sum(tx.wei), 0) FROM tx WHERE sender = wallet)
    FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.wallet, q.turn, q.id, coalesce(funds >= try_cast(ceil(price) AS HUGEINT), price < 0) AS covered,
           funds - if(covered, wei, 0)
    FROM walk w JOIN queue q ON q.wallet = w.wallet AND q.turn = w.turn + 1
)
SELECT order_id, wallet, payable, funds::DECIMAL(38, 0) AS funds_after FROM walk WHERE turn > 0
