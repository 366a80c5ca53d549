WITH judged_events AS (SELECT DISTINCT * FROM order_event WHERE kind = 'deliver')
SELECT event_id, v.order_id, message, (e.amount::HUGEINT * 80 // 100)::BIGINT AS owner_share,
       (e.amount::HUGEINT * 20 // 100)::BIGINT AS courier_share
FROM {{_event_verdicts}} v LEFT JOIN escrow e ON e.order_id = v.order_id AND message IS NULL
