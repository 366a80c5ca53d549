SELECT order_id, arg_max(status, step) AS status, min(event_id) FILTER (kind = 'pay') AS pay_event_id,
       min(event_id) FILTER (kind = 'pickup') AS pickup_event_id,
       min(event_id) FILTER (kind = 'deliver') AS deliver_event_id
FROM {{_mixed_verdicts}}
WHERE message IS NULL
GROUP BY order_id
