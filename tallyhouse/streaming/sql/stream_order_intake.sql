SELECT request_id, message, line_count::INT AS line_count, units::BIGINT AS units, total AS amount,
       wallet AS customer_wallet
FROM {{_checked_orders}}
