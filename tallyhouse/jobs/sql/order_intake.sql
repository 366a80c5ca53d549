SELECT request_id, message, order_id, total AS amount, (ts AT TIME ZONE 'UTC')::DATE AS date_created
FROM {{_checked_orders}}
