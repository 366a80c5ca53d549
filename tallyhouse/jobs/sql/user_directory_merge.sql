-- Closures cut an email's history into eras. Each era admits its first sign-up, unless stored users fill it.
WITH request AS (
    SELECT *, count(closes) OVER (PARTITION BY email_key ORDER BY ts, request_id) AS era,
           count(closes) OVER (PARTITION BY email_key) AS last_era
    FROM (
        SELECT * FROM {{_sign_ups}} WHERE fault IS NULL
        UNION ALL BY NAME
        SELECT request_id, ts, strip_accents(lower(email)) AS email_key, true AS closes
        FROM {{_requests}} WHERE route = 'delete' AND email IS NOT NULL
    )
),
added AS (
    SELECT (SELECT coalesce(max(id), 0) FROM app_user) + row_number() OVER (ORDER BY ts, request_id) AS user_id, *
    FROM (
        SELECT * FROM request
        WHERE closes IS NULL AND (era > 0 OR email_key NOT IN (SELECT strip_accents(lower(u.email)) FROM app_user u))
        QUALIFY row_number() OVER (PARTITION BY email_key, era ORDER BY ts, request_id) = 1
    )
)
SELECT user_id, email, forename, surname, request_id FROM added WHERE era = last_era
UNION ALL
SELECT id, email, forename, surname, NULL
FROM app_user u
WHERE strip_accents(lower(u.email)) NOT IN (SELECT email_key FROM request WHERE closes)
