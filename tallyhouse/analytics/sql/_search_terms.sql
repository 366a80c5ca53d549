SELECT request_id, ts, lower(email) AS caller, lower(texts['name']) AS term
FROM {{_requests}}
WHERE route = 'search' AND texts['name'] IS NOT NULL
