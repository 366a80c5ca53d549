WITH call AS (SELECT o.id, tx.* FROM store_order o JOIN {{_transactions}} tx ON tx.receiver = lower(o.address)),
backed AS (SELECT o.id, o.amount AS price, e.* FROM store_order o JOIN escrow e ON e.order_id = o.id)
SELECT order_id, 'no_order' AS finding FROM escrow WHERE order_id NOT IN (SELECT id FROM store_order)
UNION ALL
SELECT id, 'no_escrow' FROM store_order WHERE id NOT IN (SELECT order_id FROM escrow)
UNION ALL
SELECT id, 'payout_missing' FROM store_order
WHERE status = 'COMPLETE' AND id NOT IN (SELECT id FROM call WHERE kind = 'payout')
UNION ALL
SELECT DISTINCT id, 'status_behind' FROM store_order JOIN call USING (id)
WHERE (kind = 'payout' AND status <> 'COMPLETE') OR (kind = 'add_courier' AND status = 'CREATED')
UNION ALL
SELECT id, 'amount_differs' FROM backed WHERE amount IS DISTINCT FROM try_cast(trunc(price) AS BIGINT)
UNION ALL
SELECT id, 'payment_differs' FROM backed b
WHERE if(paid, amount, 0) <> (SELECT coalesce(sum(wei), 0) FROM call WHERE call.id = b.id AND kind = 'pay')
UNION ALL
SELECT id, 'courier_differs' FROM backed b
WHERE lower(courier_wallet) IS DISTINCT FROM (
    SELECT last(party ORDER BY block_number, tx_index) FROM call WHERE call.id = b.id AND kind = 'add_courier')
