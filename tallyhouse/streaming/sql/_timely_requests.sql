SELECT DISTINCT request_id, ts, route, lower(email) AS caller FROM api_request WHERE logged_at <= ts + INTERVAL 1 HOUR
