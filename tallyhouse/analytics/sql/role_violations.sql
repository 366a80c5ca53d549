SELECT request_id, route,
       CASE WHEN email IS NULL THEN 'no_login' WHEN caller IS NULL THEN 'unknown_user'
            ELSE 'not_a_customer' END AS reason,
       caller AS user_id
FROM (
    SELECT DISTINCT request_id, route, email,
           (SELECT min(id) FROM app_user u
            WHERE strip_accents(lower(u.email)) = strip_accents(lower(r.email))) AS caller
    FROM api_request r
    WHERE route IN ('search', 'order')
)
WHERE NOT EXISTS (SELECT 1 FROM userrole k WHERE k.user_id = caller AND role_code = 1)
