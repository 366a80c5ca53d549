WITH judged_events AS (SELECT DISTINCT * FROM order_event WHERE kind = 'pay')
SELECT event_id, v.order_id, message, e.amount AS paid_wei
FROM {{_event_verdicts}} v LEFT JOIN escrow e ON e.order_id = v.order_id AND message IS NULL
