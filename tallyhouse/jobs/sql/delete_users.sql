WITH closure AS (
    SELECT request_id, strip_accents(lower(email)) AS email_key,
           row_number() OVER (PARTITION BY email_key ORDER BY ts, request_id) AS place
    FROM {{_requests}} WHERE route = 'delete'
),
holder AS (
    SELECT id, strip_accents(lower(email)) AS email_key, row_number() OVER (PARTITION BY email_key ORDER BY id) AS place
    FROM app_user
)
SELECT request_id, CASE WHEN holder.id IS NULL THEN 'Unknown user.' END AS message, holder.id AS user_id,
       (SELECT count(*) FROM userrole k WHERE k.user_id = holder.id) AS links_removed
FROM closure LEFT JOIN holder USING (email_key, place)
