WITH judged_events AS (SELECT DISTINCT * FROM order_event WHERE kind IN ('pay', 'pickup', 'deliver'))
SELECT * FROM {{_event_verdicts}}
