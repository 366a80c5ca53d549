WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS accepted_events
    FROM {{_mixed_verdicts}}
    WHERE message IS NULL
    QUALIFY step = max(step) OVER (PARTITION BY order_id)
)
SELECT o.id AS order_id, coalesce(l.status, o.status) AS status, coalesce(l.paid, e.paid, false) AS paid,
       coalesce(l.courier_set, e.courier_set, false) AS courier_set,
       coalesce(l.courier_wallet, e.courier_wallet) AS courier_wallet,
       coalesce(accepted_events, 0)::INT AS accepted_events
FROM store_order o
LEFT JOIN escrow e ON e.order_id = o.id
LEFT JOIN latest l ON l.order_id = o.id
