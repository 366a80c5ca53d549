WITH judged_events AS (SELECT DISTINCT * FROM order_event WHERE kind = 'pickup')
SELECT event_id, order_id, message, CASE WHEN message IS NULL THEN courier_wallet END AS courier_wallet
FROM {{_event_verdicts}}
