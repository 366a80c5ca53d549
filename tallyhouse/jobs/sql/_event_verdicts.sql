-- Replays the caller's table `judged_events` order by order and one event at a time. Each row has the state after it.
WITH RECURSIVE attempt AS MATERIALIZED (
    SELECT v.*, row_number() OVER (PARTITION BY v.order_id ORDER BY ts, event_id) AS step,
           coalesce(actor, '') = '' AS anonymous,
           regexp_replace(lower(actor), '^0x', '') = regexp_replace(lower(customer_wallet), '^0x', '') AS by_customer,
           coalesce(coalesce(balance, 0)::HUGEINT >= try_cast(ceil(o.amount) AS HUGEINT), o.amount < 0) AS funded
    FROM judged_events v
    JOIN store_order o ON o.id = v.order_id AND o.id > 0
    JOIN escrow e ON e.order_id = o.id
),
replay(order_id, step, event_id, message, status, paid, courier_set, courier_wallet) AS (
    SELECT o.id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, status, paid, courier_set, courier_wallet
    FROM store_order o JOIN escrow e ON e.order_id = o.id
    UNION ALL
    SELECT order_id, step, event_id, fault,
           CASE done WHEN 'pickup' THEN 'PENDING' WHEN 'deliver' THEN 'COMPLETE' ELSE status END,
           paid OR done = 'pay', courier_set OR done = 'pickup',
           if(done = 'pickup', '0x' || lower(right(actor, 40)), courier_wallet)
    FROM (
        SELECT a.order_id, a.step, a.event_id, actor, status, paid, courier_set, courier_wallet, CASE kind
            WHEN 'pay' THEN CASE
                WHEN anonymous THEN 'Missing keys.'
                WHEN NOT funded THEN 'Insufficient funds.'
                WHEN paid OR NOT by_customer THEN 'Transfer already complete.' END
            WHEN 'pickup' THEN CASE
                WHEN status IN ('PENDING', 'COMPLETE') THEN 'Invalid order id.'
                WHEN anonymous THEN 'Missing address.'
                WHEN NOT regexp_full_match(actor, '(?i)(0x)?[0-9a-f]{40}') THEN 'Invalid address.'
                WHEN NOT paid THEN 'Transfer not complete.' END
            WHEN 'deliver' THEN CASE
                WHEN status <> 'PENDING' THEN 'Invalid order id.'
                WHEN anonymous THEN 'Missing keys.'
                WHEN NOT by_customer THEN 'Invalid customer account.'
                WHEN NOT paid THEN 'Transfer not complete.'
                WHEN NOT courier_set THEN 'Delivery not complete.' END
        END AS fault, if(fault IS NULL, kind, '') AS done
        FROM replay r JOIN attempt a ON a.order_id = r.order_id AND a.step = r.step + 1
    )
)
SELECT v.event_id, v.order_id, v.kind, r.step, r.status, r.paid, r.courier_set, r.courier_wallet, CASE
    WHEN v.order_id IS NULL THEN 'Missing order id.'
    WHEN r.step IS NULL THEN 'Invalid order id.'
    ELSE r.message
END AS message
FROM judged_events v LEFT JOIN replay r USING (event_id)
