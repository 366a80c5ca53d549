WITH kept AS (
    SELECT DISTINCT event_id, ts, kind, order_id, max(ts) OVER () AS latest
    FROM order_event
    WHERE order_id > 0 AND logged_at <= ts + INTERVAL 1 HOUR
)
SELECT pay.event_id, pay.order_id, pickup.event_id AS pickup_event_id,
       (epoch_us(pickup.ts) - epoch_us(pay.ts)) // 1000000 AS wait_seconds,
       CASE WHEN pickup.event_id IS NOT NULL THEN 'picked_up'
            WHEN pay.ts + INTERVAL 48 HOUR < pay.latest THEN 'overdue' ELSE 'waiting' END AS outcome
FROM kept pay
LEFT JOIN (SELECT * FROM kept WHERE kind = 'pickup') pickup
    ON pickup.order_id = pay.order_id AND pickup.ts BETWEEN pay.ts AND pay.ts + INTERVAL 48 HOUR
WHERE pay.kind = 'pay'
QUALIFY row_number() OVER (PARTITION BY pay.event_id ORDER BY pickup.ts, pickup.event_id) = 1
