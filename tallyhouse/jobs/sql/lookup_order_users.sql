SELECT o.id AS order_id, o.email, u.id IS NOT NULL AS found, u.id AS user_id, forename, surname
FROM store_order o LEFT JOIN app_user u ON strip_accents(lower(u.email)) = strip_accents(lower(o.email))
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY u.id) = 1
