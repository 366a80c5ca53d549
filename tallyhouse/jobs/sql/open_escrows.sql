SELECT order_id, try_cast(trunc(total) AS BIGINT) AS amount, '0x' || repeat('1', 40) AS owner_wallet,
       wallet AS customer_wallet, false AS paid, false AS courier_set
FROM {{_checked_orders}}
WHERE message IS NULL
