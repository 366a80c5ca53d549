SELECT CASE WHEN e.order_id IS NULL THEN 'no_escrow' WHEN status = 'PENDING' THEN 'under_way'
            WHEN paid THEN 'awaiting_pickup' ELSE 'awaiting_payment' END AS stage,
       CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89' ELSE '90+' END AS age_band,
       count(*) AS order_count, sum(o.amount) AS amount,
       coalesce(sum(e.amount) FILTER (paid), 0)::DECIMAL(38, 0) AS locked_wei,
       first(o.id ORDER BY date_created, o.id) AS oldest_order_id
FROM (SELECT *, max(date_created) OVER () - date_created AS age FROM store_order) o
LEFT JOIN escrow e ON e.order_id = o.id
WHERE status <> 'COMPLETE'
GROUP BY stage, age_band
