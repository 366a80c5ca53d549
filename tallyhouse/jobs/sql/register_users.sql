WITH judged AS (
    SELECT *, coalesce(fault, CASE
        WHEN email_key IN (SELECT strip_accents(lower(u.email)) FROM app_user u)
          OR row_number() OVER (PARTITION BY email_key, fault ORDER BY ts, request_id) > 1 THEN 'Email already exists.'
    END) AS message
    FROM {{_sign_ups}}
)
SELECT request_id, message,
       (SELECT coalesce(max(id), 0) FROM app_user) + row_number() OVER (ORDER BY ts, request_id) AS user_id,
       email, role_code
FROM judged WHERE message IS NULL
UNION ALL BY NAME
SELECT request_id, message FROM judged WHERE message IS NOT NULL
