SELECT e.order_id, owner_wallet, courier_wallet, (e.amount::HUGEINT * 80 // 100)::BIGINT AS owner_share,
       (e.amount::HUGEINT * 20 // 100)::BIGINT AS courier_share, (e.amount % 5 <> 0)::BIGINT AS remainder
FROM escrow e JOIN store_order o ON o.id = e.order_id
WHERE o.status = 'COMPLETE'
